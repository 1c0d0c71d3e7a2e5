"""Chat formatting: conversations as one text each, with tokens and a loss mask.

A conversation is rendered whole and tokenised once. The tokeniser reports
which characters each token covers, so the mask needs no second pass over
single turns: both the turns' text spans and the tokens are in ascending
order, and a binary search finds the tokens of each span.

The marks between turns are tokens of their own, so no token reaches across
the edge of a turn. A mark that occurs inside a role or text is broken up by a
backslash after its first character, and one more backslash is added where
some are there already, so that reading back gives every text unchanged.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.vocabularies import byte_encoding, encode_whole

_BATCH = 200


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``head`` role ``body`` text ``end``.

    No mark may hold the first character of another mark except at its own
    start; then marks never overlap with each other or with a text beside them.
    """

    head: str = "[INST]"
    body: str = "[/INST]"
    end: str = "</s>"

    def __post_init__(self):
        marks = (self.head, self.body, self.end)
        if len(set(marks)) < 3 or any(len(m) < 2 or m[1] == "\\" or any(n[0] in m[1:] for n in marks) for m in marks):
            raise ValueError(f"marks {marks} can be confused with each other")

    @functools.cached_property
    def _broken(self) -> tuple[re.Pattern, re.Pattern]:
        marks = [(re.escape(m[0]), re.escape(m[1:])) for m in (self.head, self.body, self.end)]
        return (
            re.compile("|".join(rf"(?<={first})(?=\\*{rest})" for first, rest in marks)),
            re.compile("|".join(rf"(?<={first})\\(?=\\*{rest})" for first, rest in marks)),
        )

    def escape(self, text: str) -> str:
        """The text without any mark in it."""
        return self._broken[0].sub(r"\\", text)

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._broken[1].sub("", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """The formatted conversation and where each turn's text starts and ends in it."""
        parts, spans, at = [], [], 0
        for role, text in turns:
            start = self.head + self.escape(role) + self.body
            text = self.escape(text)
            spans.append((at + len(start), at + len(start) + len(text)))
            parts += (start, text, self.end)
            at = spans[-1][1] + len(self.end)
        return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Roles and texts of a formatted conversation."""
        turns = (t.split(self.body) for t in formatted.split(self.end)[:-1])
        return [(self.unescape(role[len(self.head) :]), self.unescape(text)) for role, text in turns]


class ChatEncoder:
    """A byte-level vocabulary with the template's marks added; strings of its own special tokens stay ordinary text."""

    def __init__(self, path: str, template: ChatTemplate):
        self.encoding, self.lengths = byte_encoding(path, (template.head, template.body, template.end))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text's tokens, and the first character and one past the last that each covers."""
        ids = np.array(encode_whole(self.encoding, text), np.int32)
        ends = np.cumsum(self.lengths[ids])
        characters = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)  # continuation bytes begin none
        return ids, characters[ends - self.lengths[ids]] - 1, characters[ends - 1]


@functools.cache
def chat_encoder(path: str, template: ChatTemplate) -> ChatEncoder:
    """The encoder of this worker process, kept between its tasks."""
    return ChatEncoder(path, template)


def tokens_in(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens overlap any of the spans; spans and tokens are in ascending order, spans disjoint."""
    spans = spans[spans[:, 1] > spans[:, 0]]
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, np.searchsorted(ends, spans[:, 0], "right"), 1)
    np.add.at(edges, np.searchsorted(starts, spans[:, 1], "left"), -1)
    return np.cumsum(edges[:-1]) > 0


def masked_texts(text: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The stretches of text that the masked tokens cover; tokens that share a character count it once."""
    starts, ends = starts[mask], ends[mask]
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1]))) if len(starts) else starts
    last = np.append(first[1:], len(starts)) - 1
    return [text[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())] if len(starts) else []


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    bounds = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(arrays), kind))


def format_conversations(
    turns: DataFrame,
    tokenizer: str,
    loss_roles: tuple[str, ...] = ("assistant",),
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, formatted, token_ids, token_starts, token_ends, loss.

    ``loss`` marks the tokens of texts whose role is in ``loss_roles``; starts
    and ends count characters of ``formatted``. Turns are in the order of
    ``turn_col``, missing numbers first, equal ones by role and text, repeated
    rows all kept. Missing roles and texts are empty; rows without an id form
    one conversation. Other columns are left out. An empty table gives an
    empty result. A conversation is a single row of the result and must fit
    into a task's memory as such.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    whole = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), *text))).alias("turns"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_encoder(tokenizer, template)
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                told = [[(t["role"], t["text"]) for t in turns] for turns in part.column(1).to_pylist()]
                texts, spans = zip(*map(template.render, told))
                ids, starts, ends, loss = [], [], [], []
                for turns, text, span in zip(told, texts, spans):
                    for column, values in zip((ids, starts, ends), encoder.encode(text)):
                        column.append(values)
                    wanted = np.array([role in loss_roles for role, _ in turns], bool)
                    loss.append(tokens_in(span[wanted], starts[-1], ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(texts, pa.string()),
                        *(_lists(a, pa.int32()) for a in (ids, starts, ends)),
                        _lists(loss, pa.bool_()),
                    ],
                    ["id", "formatted", "token_ids", "token_starts", "token_ends", "loss"],
                )

    kind = turns.schema[id_col].dataType.simpleString()
    numbers = ", ".join(f"{c} array<int>" for c in ("token_ids", "token_starts", "token_ends"))
    return whole.mapInArrow(per_batch, f"id {kind}, formatted string, {numbers}, loss array<boolean>").withColumnRenamed("id", id_col)


def read_back(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add ``turns`` (role and text, parsed from the formatted text) and ``loss_texts`` (what the loss mask covers).

    Takes the columns that ``format_conversations`` gives; all are kept.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            turns, covered = [], []
            columns = (batch.column(c) for c in ("formatted", "token_starts", "token_ends", "loss"))
            for text, starts, ends, loss in zip(*columns):
                text = text.as_py()
                turns.append([{"role": r, "text": t} for r, t in template.parse(text)])
                places = (np.asarray(x.values.to_numpy(zero_copy_only=False)) for x in (starts, ends, loss))
                covered.append([template.unescape(t) for t in masked_texts(text, *places)])
            both = [pa.array(turns, pa.list_(turn)), pa.array(covered, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *both], [*batch.schema.names, "turns", "loss_texts"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in formatted.schema)
    return formatted.mapInArrow(parse, f"{kept}, turns array<struct<role:string,text:string>>, loss_texts array<string>")


def formatting_digest(formatted: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """Counts and hashes of what the formatted conversations and their loss masks say, for checks against the source.

    ``turns_sha256`` covers role, newline, text and newline of each turn;
    ``loss_chars`` and ``loss_sha256`` cover all text under the mask.
    """
    told = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learnt = F.concat_ws("", "loss_texts")
    return read_back(formatted, template).select(
        id_col,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
