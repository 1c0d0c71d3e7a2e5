"""A uniform random shuffle of a corpus into shards of exact sizes.

Rows leave their file and reach a block of a shard in numbers drawn in advance:
the matrix of how many rows go from each file to each block follows the
multivariate hypergeometric law, exactly as if all rows had been shuffled at
once. Each task then permutes its own rows onto those numbers, the rows are
exchanged, and each block is permuted again. Sizes are therefore exact without
a second count, and no task sees more than a file or a block.

The matrix is never held as a whole. Files are halved again and again, and the
share of each half is drawn from a generator that the half's own position seeds,
so that every task finds its row of the matrix by itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_NUMPY_MOST = 10**9


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn without replacement, are good; for populations of any size."""
    if good + bad < _NUMPY_MOST:
        return int(rng.hypergeometric(good, bad, taken))
    low, high = max(0, taken - bad), min(good, taken)
    mean = taken * good / (good + bad)
    width = 12 * int(np.sqrt(mean * (1 - good / (good + bad)) + 1)) + 12
    k = np.arange(max(low, int(mean) - width), min(high, int(mean) + width) + 1, dtype=np.float64)
    ratio = np.log(good - k[:-1]) + np.log(taken - k[:-1]) - np.log(k[1:]) - np.log(bad - taken + k[1:])
    weight = np.concatenate(([0.0], np.cumsum(ratio)))
    chance = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(chance, rng.random() * chance[-1])])


def rows_to_blocks(counts: np.ndarray, sizes: np.ndarray, file: int, seed: int) -> np.ndarray:
    """The file's row of the communication matrix: how many of its rows go to each block.

    ``counts`` are the rows of each file, ``sizes`` those of each block.
    """
    before = np.concatenate(([0], np.cumsum(counts)))
    first, last, share = 0, len(counts), sizes.astype(np.int64)
    while last - first > 1:
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        taken, rest = int(before[middle] - before[first]), int(before[last] - before[first])
        left = np.zeros_like(share)
        for k, size in enumerate(share.tolist()):
            rest -= size
            left[k] = draw_hypergeometric(rng, size, rest, taken) if taken else 0
            taken -= int(left[k])
        first, last, share = (first, middle, left) if file < middle else (middle, last, share - left)
    return share


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, block_rows: int = 100_000) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (its place there, gapless from 0) to every row.

    Every order of all rows is equally likely; shard sizes differ by one row at
    most. Repeated rows are placed one by one. Columns of these names are
    replaced; an empty table gives an empty result.
    """
    written = stored(docs.drop("shard", "slot"), "unshuffled").select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = sorted((r["_file"], r["count"]) for r in written.groupBy("_file").count().collect())
    counts = np.array([n for _, n in files], np.int64)
    number = {name: k for k, (name, _) in enumerate(files)}
    total = int(counts.sum())
    shard_rows = [total // shards + (s < total % shards) for s in range(shards)]
    parts = max(1, -(-max(shard_rows) // block_rows))
    sizes = np.array([n // parts + (b < n % parts) for n in shard_rows for b in range(parts)], np.int64)

    @F.pandas_udf("int")
    def block_of(file: pd.Series, row: pd.Series) -> pd.Series:
        blocks = np.zeros(len(row), np.int32)
        for name in file.unique():
            own, k = (file == name).to_numpy(), number[name]
            order = np.repeat(np.arange(len(sizes), dtype=np.int32), rows_to_blocks(counts, sizes, k, seed))
            np.random.default_rng([seed, len(counts), k]).shuffle(order)
            blocks[own] = order[row[own]]
        return pd.Series(blocks)

    offsets = (np.cumsum(sizes) - sizes).reshape(shards, parts)
    first = F.array(*(F.lit(int(o)) for o in (offsets - offsets[:, :1]).ravel())) if parts > 1 else None
    within = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed), "_file", "_row"), "_file", "_row")
    placed = written.withColumn("_block", block_of("_file", "_row")).withColumn("slot", F.row_number().over(within).cast("bigint") - 1)
    if first is not None:
        placed = placed.withColumn("slot", F.col("slot") + first[F.col("_block")])
    return placed.withColumn("shard", F.floor(F.col("_block") / parts).cast("int")).drop("_file", "_row", "_block")


@job
def shuffled_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 24 and its slot there, with the size and checksum of its text."""
    placed = shuffle_into_shards(read_table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
