import os
import random

import pytest

from visitlake.llm.chat_format import ChatTemplate, format_conversations, read_back

# Made-up turns: control strings whole, cut, escaped and side by side.
PARTS = ["</s>", "[INST]", "[/INST]", "<", "/s>", "[", "\\", "<\\/s>", "[\\\\INST]", "INST]", " ", "\n", "ok", "é", "🙂", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escaping_is_reversible_and_leaves_no_mark():
    template, draw = ChatTemplate(), random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(PARTS, k=draw.randint(0, 8)))
        assert template.unescape(template.escape(text)) == text
        assert not any(m in template.escape(text) for m in (template.head, template.body, template.end))


def test_marks_that_overlap_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(head="<a<", body="<b>", end="</s>")


def test_conversations_and_loss_text_read_back(spark, vocabulary):
    draw = random.Random(4)
    rows = [
        (conv, turn, draw.choice(["user", "assistant", "system", "assistant"]), "".join(draw.choices(PARTS, k=draw.randint(0, 8))), 1)
        for conv in range(40)
        for turn in range(draw.randint(1, 9))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int").repartition(5)
    got = {r["conv_id"]: r for r in read_back(format_conversations(turns, vocabulary)).collect()}
    for conv in range(40):
        told = [(role, text) for c, _, role, text, _ in rows if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == told
        assert got[conv]["loss_texts"] == [text for role, text in told if role == "assistant" and text]


def test_missing_values_repeated_rows_and_empty_tables(spark, vocabulary):
    rows = [(None, 1, "user", "b"), (None, None, None, None), (7, 0, "assistant", "x" * 200_000), (7, 0, "assistant", "y"), (7, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_conversations(turns, vocabulary)).collect()}
    assert [tuple(t) for t in got[None]["turns"]] == [("", ""), ("user", "b")]
    assert got[7]["loss_texts"] == ["x" * 200_000, "y", "y"]
    assert read_back(format_conversations(turns.limit(0), vocabulary)).count() == 0
