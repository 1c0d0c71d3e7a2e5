"""Benchmark decontamination: find benchmark passages inside training documents.

The word windows of all benchmark items form a lookup set that every task
holds in memory while it scans its documents once. Most positions of a
document are dismissed without a lookup, because a window can only occur where
all of its words belong to the benchmark's vocabulary; the rest are looked up
by hash and then compared word by word.

The lookup set's size is measured first. A benchmark beyond ``block_bytes`` is
scanned in blocks of items, one after the other, each adding its hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm.words import alphanumeric_words
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_HIT = "n_words bigint, hits array<struct<first:bigint,last:bigint>>, items array<string>"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SCAN_WORDS = 1 << 20


class WindowIndex:
    """Every window of ``size`` consecutive words of the given (item id, text) rows.

    An item with fewer words is one window of its own length; one without
    words has none.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = {}
        self.factors = np.random.default_rng(size).integers(1, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
        hashes: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            words = alphanumeric_words(text)
            if not words:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64)
            length = min(size, len(ids))
            starts = np.arange(len(ids) - length + 1)
            hashes.setdefault(length, []).append(self._hash(ids, starts, length))
            for at in starts.tolist():
                named = self.items.setdefault(ids[at : at + length].tobytes(), set())
                if item is not None:
                    named.add(item)
        self.hashes = {length: np.unique(np.concatenate(h)) for length, h in hashes.items()}

    def _hash(self, ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for k in range(length):
            total += ids[starts + k] * self.factors[k]
        return total

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(position, length, item ids) of each window in a sequence of word numbers; 0 is an unknown word."""
        known = np.concatenate(([0], np.cumsum(ids != 0)))
        for length, hashes in self.hashes.items():
            starts = np.flatnonzero(known[length:] - known[:-length] == length)
            found = self._hash(ids, starts, length)
            nearest = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for at in starts[hashes[nearest] == found].tolist():
                named = self.items.get(ids[at : at + length].tobytes())
                if named is not None:
                    yield at, length, named

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text: number of words, runs of hit words (first, one past the last), ids of the items found."""
        at = 0
        while at < len(texts):
            counts, parts, total = [], [], 0
            while at < len(texts) and total < _SCAN_WORDS:  # texts are joined with an unknown word between them
                words = alphanumeric_words(texts[at])
                parts.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words)))
                parts.append(np.zeros(1, np.uint64))
                counts.append(len(words))
                total += len(words) + 1
                at += 1
            starts = np.concatenate(([0], np.cumsum(np.array(counts) + 1)))
            runs: list[list[tuple[int, int]]] = [[] for _ in counts]
            items: list[set[str]] = [set() for _ in counts]
            for position, length, named in self.find(np.concatenate(parts)):
                k = int(np.searchsorted(starts, position, "right")) - 1
                runs[k].append((position - int(starts[k]), position - int(starts[k]) + length))
                items[k] |= named
            yield from zip(counts, map(merged, runs), items)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint runs in ascending order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def scanner(index: Broadcast):
    """A column function that gives a text's number of words, runs of hit words and item ids."""

    @F.pandas_udf(_HIT)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            hits = list(index.value.scan(batch.tolist()))
            yield pd.DataFrame(
                {
                    "n_words": [n for n, _, _ in hits],
                    "hits": [[{"first": a, "last": b} for a, b in runs] for _, runs, _ in hits],
                    "items": [sorted(items) for _, _, items in hits],
                }
            )

    return scan


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = 13,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add n_words, hits (runs of hit words) and items (ids of the items found) to every document.

    Missing and empty texts have no words and no hits. An item without an id
    hits but is not named. Columns of these names in ``docs`` are replaced; an
    empty benchmark gives documents without hits.
    """
    benchmark = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = docs.drop("n_words", "hits", "items")
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([(r["id"], r["text"]) for r in rows], window_words))

        found = found.withColumn(f"_found{block}", scanner(index)(F.col(text_col)))
        if block + 1 < blocks:  # one block in memory at a time
            found = stored(found, "decontaminated")
            index.destroy()
    each = [f"_found{k}" for k in range(blocks)]
    if blocks == 1:
        return found.select("*", "_found0.*").drop(*each)
    join_runs = F.udf(lambda runs: merged([(r["first"], r["last"]) for r in runs]), "array<struct<first:bigint,last:bigint>>")
    return (
        found.withColumn("n_words", F.col("_found0.n_words"))
        .withColumn("hits", join_runs(F.flatten(F.array(*(F.col(f"{c}.hits") for c in each)))))
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"{c}.items") for c in each))))))
        .drop(*each)
    )


def hit_words() -> F.Column:
    """Number of words inside the runs of ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])


def contaminated(share: int = 20) -> F.Column:
    """Whether hit words make up at least one in ``share`` of a document's words."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("n_words"))


def without_hits(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the runs of ``hits`` out of the texts, from the first to the last hit word."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        def one(text: str, runs: list[dict]) -> str:
            words = [m.span() for m in _WORD.finditer(text)]
            kept, at = [], 0
            for run in runs:
                kept.append(text[at : words[run["first"]][0]])
                at = words[run["last"] - 1][1]
            return "".join([*kept, text[at:]])

        return pd.Series([one(t, h) for t, h in zip(texts, hits)])

    hit = docs.where(F.size("hits") > 0)
    return docs.where(F.size("hits") == 0).unionByName(hit.withColumn(text_col, cut(text_col, "hits")))


@job
def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its hit words, the benchmark items behind them and whether it counts as contaminated."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
