"""Aligning the tokens that two vocabularies give for the same text.

Both tokenisations are lists of ascending byte offsets where tokens end. The
shorter list is looked up in the longer one by galloping search: doubling
steps from the last place found until a stretch is passed, then binary search
within it. Offsets that both lists have cut the text into groups; the places
found also say which tokens of the longer list each token of the shorter one
overlaps.

Documents are tokenised once and stored as ids. How often two ids overlap in
all documents is counted from there and then looked up for each document.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from visitlake.llm.vocabularies import byte_encoding, encode_whole
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_ROWS = 250
_STRETCH = 1024
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_SUMS = ("n_best", "count_sum")


def galloped(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each number of ``short``, the place of the first number in ``long`` that is not smaller.

    Both ascend, and the last number of ``long`` is not smaller than any of
    ``short``. Numbers are taken a stretch at a time: doubling steps find a
    place beyond the stretch's last number, binary search those in between.
    """
    places, at = np.zeros(len(short), np.int64), 0
    for first in range(0, len(short), _STRETCH):
        stretch = short[first : first + _STRETCH]
        step = 1
        while at + step < len(long) and long[at + step] < stretch[-1]:
            step *= 2
        found = places[first : first + _STRETCH] = at + np.searchsorted(long[at : at + step + 1], stretch)
        at = int(found[-1])
    return places


def aligned(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups and links of two tokenisations of the same bytes, given as the offsets where their tokens end.

    A row of the first array is (number of A tokens, number of B tokens) up to
    the end of a group; one of the second (A token, B token) for two tokens
    that share a byte.
    """
    turned = len(ends_a) > len(ends_b)
    short, long = (ends_b, ends_a) if turned else (ends_a, ends_b)
    last = galloped(short, long)
    common = np.flatnonzero(long[last] == short)
    first = np.zeros_like(last)
    first[1:] = last[:-1]
    first[common[common + 1 < len(first)] + 1] += 1
    width = last - first + 1
    token = np.repeat(np.arange(len(short)), width)
    partner = np.arange(len(token)) - np.repeat(np.cumsum(width) - width - first, width)
    groups, links = np.stack([common + 1, last[common] + 1], 1), np.stack([token, partner], 1)
    return (groups[:, ::-1], links[:, ::-1]) if turned else (groups, links)


class TwoVocabularies:
    """Encoders and the bytes of each token of a byte-level vocabulary (A) and a piece vocabulary with byte fallback (B)."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.a_lengths = byte_encoding(byte_file)
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [(k, self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in pieces]
        self.b_lengths = np.array([*map(len, self.b_bytes)])
        most = max(len(self.a_lengths), len(self.b_lengths))
        self.kind = np.dtype("<u2" if most <= 1 << 16 else "<u4")
        self.spelled = [f"{i}{mark}" for i in range(most) for mark in ",|;"]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of both vocabularies for a space and the text, as numbers of type ``kind``; none where they spell something else."""
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            spaced = f" {text}".encode()
            a = encode_whole(self.a, f" {text}") if text else []
            if a and self.a.decode_bytes(a) == spaced == b"".join(map(self.b_bytes.__getitem__, b)):
                yield np.array(a, self.kind).tobytes(), np.array(b, self.kind).tobytes()
            else:
                yield b"", b""


@functools.cache
def two_vocabularies(byte_file: str, piece_file: str) -> TwoVocabularies:
    """The vocabularies of this worker process, kept between its tasks."""
    return TwoVocabularies(byte_file, piece_file)


def tokenise_twice(docs: DataFrame, byte_file: str, piece_file: str, text_col: str = "text") -> DataFrame:
    """Add ids_a and ids_b to every document: its token ids as little-endian numbers,
    of 16 bits where both vocabularies fit into them, else of 32.

    Both vocabularies see the text with one space before it; strings of their
    special tokens are ordinary text. Texts that are missing, empty or not
    spelled exactly by the tokens have none. Columns of these names are replaced.
    """

    @F.pandas_udf("ids_a binary, ids_b binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        both = two_vocabularies(byte_file, piece_file)
        for batch in batches:
            for at in range(0, max(1, len(batch)), _ROWS):  # small results, one after the other
                found = both.encode(batch.iloc[at : at + _ROWS].tolist())
                yield pd.DataFrame(found, columns=["ids_a", "ids_b"], dtype=object)

    docs = docs.drop("ids_a", "ids_b").withColumn("_ids", encode(F.col(text_col)))
    return docs.select("*", "_ids.*").drop("_ids")


class _Batch:
    """The alignment of several documents, joined to one text."""

    def __init__(self, both: TwoVocabularies, ids_a: list[bytes], ids_b: list[bytes]):
        self.a, self.b = (np.frombuffer(b"".join(ids), both.kind).astype(np.int64) for ids in (ids_a, ids_b))
        self.groups, links = aligned(np.cumsum(both.a_lengths[self.a]), np.cumsum(both.b_lengths[self.b]))
        self.links = self.a[links[:, 0]] << 32 | self.b[links[:, 1]]
        self.ends_a, self.ends_b = (np.cumsum([len(i) // both.kind.itemsize for i in ids]) for ids in (ids_a, ids_b))
        self.ends_groups = np.searchsorted(self.groups[:, 0], self.ends_a, "right")
        self.ends_links = np.searchsorted(links[:, 0], self.ends_a)

    def spelled(self, both: TwoVocabularies) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2``."""
        until = np.concatenate([np.zeros((1, 2), np.int64), self.groups])
        sizes = np.diff(until, axis=0)
        marked = np.zeros(len(self.a) + len(self.b), np.int64)
        marked[np.arange(len(self.a)) + np.repeat(until[:-1, 1], sizes[:, 0])] = 3 * self.a
        marked[np.arange(len(self.b)) + np.repeat(until[1:, 0], sizes[:, 1])] = 3 * self.b
        marked[self.groups[:, 0] + until[:-1, 1] - 1] += 1
        marked[self.groups.sum(1) - 1] += 2
        ends = [0, *(self.ends_a + self.ends_b).tolist()]
        return ["".join(map(both.spelled.__getitem__, marked[a:b].tolist()))[:-1] for a, b in zip(ends, ends[1:])]


def _between(ends: np.ndarray, running: np.ndarray | None = None) -> np.ndarray:
    """Sizes of consecutive stretches, or the growth of a running total over them."""
    return np.diff(ends if running is None else np.append(0, running)[ends], prepend=0)


def _added(links: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different links in ascending order and the sums of their numbers."""
    order = np.argsort(links, kind="stable")
    links, times = links[order], times[order]
    first = np.flatnonzero(np.diff(links, prepend=-1))
    return links[first], np.add.reduceat(times, first) if len(first) else times


def count_links(tokenised: DataFrame, byte_file: str, piece_file: str, held: int = 1_000_000) -> DataFrame:
    """(link, n, best): how often two ids share a byte in all documents, and whether no A id does so more often with that B id.

    ``link`` is the A id << 32 | the B id. There are at most as many rows as
    pairs of ids, however many documents there are.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = two_vocabularies(byte_file, piece_file)
        links, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                new = _Batch(both, *(c.to_pylist() for c in batch.slice(at, _ROWS).columns)).links
                links, times = _added(np.append(links, new), np.append(times, np.ones_like(new)))
                if len(links) > held:
                    yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(times)], ["link", "n"])
                    links, times = links[:0], times[:0]
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(times)], ["link", "n"])

    each = tokenised.select("ids_a", "ids_b").mapInArrow(per_batch, "link bigint, n bigint")
    totals = stored(each.groupBy("link").agg(F.sum("n").alias("n")), "token-links").withColumn("_b", F.col("link").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("_b").agg(F.max("n").alias("_most"))
    return totals.join(highest, "_b").select("link", "n", (F.col("n") == F.col("_most")).alias("best"))


def _scorer(byte_file: str, piece_file: str, block: Broadcast):
    """A column function that gives a document's alignment and the sums over those of its links that the block holds."""
    kinds = ", ".join(f"{c} bigint" for c in (*_COUNTS, *_SUMS))

    @F.pandas_udf(f"{kinds}, groups string")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        both = two_vocabularies(byte_file, piece_file)
        known, times, best = block.value
        for ids_a, ids_b in batches:
            for at in range(0, max(1, len(ids_a)), _ROWS):  # small results, one after the other
                found = _Batch(both, *(ids.iloc[at : at + _ROWS].tolist() for ids in (ids_a, ids_b)))
                place = np.searchsorted(known, found.links)
                held = known[place] == found.links
                ends = (found.ends_a, found.ends_b, found.ends_groups, found.ends_links)
                columns = dict(zip(_COUNTS, map(_between, ends)))
                for name, worth in zip(_SUMS, (best, times)):
                    columns[name] = _between(found.ends_links, np.cumsum(worth[place] * held))
                yield pd.DataFrame(columns | {"groups": found.spelled(both)})

    return score


def align_tokens(tokenised: DataFrame, byte_file: str, piece_file: str, block_links: int = 4_000_000) -> DataFrame:
    """Add the alignment of its two tokenisations to every document that ``tokenise_twice`` gave.

    * groups: the ids between two offsets where tokens of both end, as ``a1,a2|b1;a3|b2``
    * n_a, n_b, n_groups, n_links: number of tokens, groups, and pairs of tokens that share a byte
    * count_sum: over the links, how often all documents link the two ids
    * n_best: links whose B id is linked with no other A id more often

    Documents without tokens get zeros and empty groups. Columns of these names
    are replaced, others kept; an empty table gives an empty result. The links'
    numbers are looked up in blocks of about ``block_links`` id pairs, so that
    no task holds more at once. Store the tokenised documents first: they are
    read twice.
    """
    spark = tokenised.sparkSession
    links = stored(count_links(tokenised, byte_file, piece_file), "token-link-counts")
    blocks = 1 + links.count() // block_links
    before = [f"_{c}" for c in _SUMS]
    docs = tokenised.drop(*_COUNTS, *_SUMS, "groups").withColumns({c: F.lit(0).cast("bigint") for c in before})
    for k in range(blocks):
        part = links.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == k).toArrow().sort_by("link")
        known, times, best = (np.append(part[c].to_numpy().astype(np.int64), -1) for c in ("link", "n", "best"))
        known[-1] = np.iinfo(np.int64).max
        block = spark.sparkContext.broadcast((known, times, best))
        docs = docs.withColumn("_found", _scorer(byte_file, piece_file, block)("ids_a", "ids_b"))
        if k + 1 < blocks:  # one block in memory at a time
            docs = docs.withColumns({f"_{c}": F.col(f"_{c}") + F.col(f"_found.{c}") for c in _SUMS})
            docs = stored(docs.drop("_found"), "aligned")
            block.destroy()
    sums = [(F.col(f"_{c}") + F.col(f"_found.{c}")).alias(c) for c in _SUMS]
    return docs.select("*", "_found.groups", *(f"_found.{c}" for c in _COUNTS), *sums).drop("_found", *before)


@job
def aligned_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token alignment between two public vocabularies, its groups as a hash.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = align_tokens(stored(tokenise_twice(docs, *files).drop("text"), "tokens"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", *_COUNTS, *_SUMS, digest.alias("groups_sha256"))
