import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from visitlake.llm.token_alignment import align_tokens, aligned, galloped, tokenise_twice
from visitlake.llm.vocabularies import byte_encoding, byte_letters, encode_whole
from visitlake.session import stored

SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_hand(text, files):
    """Groups and linked ids, found by comparing each A token with each B token."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = byte_letters()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    ends_a = np.cumsum([len(bytes(letters[c] for c in a.id_to_token(i))) for i in ids_a]).tolist()
    ends_b = np.cumsum([1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]).tolist()
    if ends_a[-1] != len(f" {text}".encode()) or ends_b[-1] != ends_a[-1]:
        return "", []
    starts_a, starts_b = [0, *ends_a], [0, *ends_b]
    links = [
        (ids_a[i], ids_b[k])
        for i in range(len(ids_a))
        for k in range(len(ids_b))
        if starts_a[i] < ends_b[k] and starts_b[k] < ends_a[i]
    ]
    groups, last = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        sides = [[i for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        last = end
    return ";".join(groups), links


TEXTS = ["the  cat's\n hat", "Übermäßig 漢字 🙂", "<|endoftext|></s>", "a▁b", "x" * 300, " \t\r\n", "1234 + 5,678", "the the the", "the"]


def test_alignment_equals_comparing_all_tokens(spark, files):
    rows = [(k, t, "mine") for k, t in enumerate([*TEXTS, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    tokenised = stored(tokenise_twice(docs, *files), "test-tokens")
    for block_links in (4_000_000, 40):  # also with the links' numbers looked up in several blocks
        got = {r["doc_id"]: r for r in align_tokens(tokenised, *files, block_links=block_links).collect()}
        expected = [by_hand(t, files) if t else ("", []) for _, t, _ in rows]
        times = Counter(link for _, links in expected for link in links)
        best = {b: max(n for (_, other), n in times.items() if other == b) for _, b in times}
        for k, (groups, links) in enumerate(expected):
            assert got[k]["groups"] == groups
            assert got[k]["n_links"] == len(links)
            assert got[k]["count_sum"] == sum(times[link] for link in links)
            assert got[k]["n_best"] == sum(times[link] == best[link[1]] for link in links)
    assert got[3]["n_a"] == got[9]["n_a"] == got[10]["n_b"] == 0


def test_gallop_finds_what_binary_search_finds():
    draw = np.random.default_rng(5)
    for size, more in ((1, 1), (10, 5000), (5000, 5100), (3000, 100_000)):
        long = np.cumsum(draw.integers(1, 9, more + size))
        short = np.unique(draw.integers(1, long[-1] + 1, size))
        assert (galloped(short, long) == np.searchsorted(long, short)).all()


def test_alignment_is_symmetric():
    a, b = np.array([2, 5, 6, 9]), np.array([1, 5, 7, 8, 9])
    groups, links = aligned(a, b)
    assert groups.tolist() == [[2, 2], [4, 5]]
    assert links.tolist() == [[0, 0], [0, 1], [1, 1], [2, 2], [3, 2], [3, 3], [3, 4]]
    turned = aligned(b, a)
    assert turned[0][:, ::-1].tolist() == groups.tolist() and sorted(turned[1][:, ::-1].tolist()) == links.tolist()


def test_very_long_white_space_is_cut_as_in_the_vocabulary_file(files):
    whole, (encoding, _) = Tokenizer.from_file(files[0]), byte_encoding(files[0])
    for text in ("a" + " " * 30_000 + "b", "a" + " " * 10_001, " " * 10_001 + "\n\nb", "a" + " " * 10_000 + "b c"):
        assert encode_whole(encoding, text) == whole.encode(text, add_special_tokens=False).ids
    assert sum(map(len, encoding.decode_tokens_bytes(encode_whole(encoding, "a" + " " * 2_000_000 + "b")))) == 2_000_002


def test_odd_and_empty_tables(odd_docs, no_docs, files):
    assert align_tokens(tokenise_twice(odd_docs, *files), *files).count() == odd_docs.count()
    empty = align_tokens(tokenise_twice(no_docs, *files), *files)
    assert empty.count() == 0 and set(SUMS) < set(empty.columns)
