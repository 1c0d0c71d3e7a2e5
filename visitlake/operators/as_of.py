"""Joining facts to the version of a dimension row that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.session import stored


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, at: str, values: list[str], hot_rows: int = 1_000_000
) -> DataFrame:
    """Add the ``values`` of the version of ``key`` that is valid at ``at``; every fact stays exactly once.

    ``versions`` have valid_from (inclusive) and valid_to (exclusive), NULL
    for an open end. Without a valid version, or a key or time, the values are
    NULL. All versions of a key come as one row, so a key with many versions
    joins like any other. A key with over ``hot_rows`` facts, and over a
    thousandth of all, is dealt to several tasks with a copy of its versions each.
    """
    counts = stored(facts.groupBy(key).agg(F.count("*").alias("_n")), "facts-by-key")
    limit = max(hot_rows, (counts.agg(F.sum("_n")).first()[0] or 0) // 1000)
    hot = counts.where((F.col("_n") > limit) & F.col(key).isNotNull()).select(key, F.ceil(F.col("_n") / limit).cast("int").alias("_copies"))
    hot = F.broadcast(hot)  # fewer than a thousand keys can hold over a thousandth of the facts each
    copies = F.coalesce("_copies", F.lit(1))
    spans = (
        versions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.collect_list(F.struct("valid_from", "valid_to", *values)).alias("_versions"))
        .join(hot, key, "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        .drop("_copies")
    )
    dealt = facts.join(hot, key, "left").withColumn("_copy", F.pmod(F.xxhash64(*facts.columns), copies).cast("int")).drop("_copies")
    valid = F.filter(
        "_versions",
        lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= F.col(at))) & (v["valid_to"].isNull() | (v["valid_to"] > F.col(at))),
    )
    joined = dealt.join(spans, [key, "_copy"], "left").withColumn("_valid", F.when(F.col(at).isNotNull(), F.get(valid, F.lit(0))))
    return joined.select(*facts.columns, *(F.col(f"_valid.{v}").alias(v) for v in values))
