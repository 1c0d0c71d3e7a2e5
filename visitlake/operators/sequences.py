"""Running aggregates along an ordered sequence, safe for very hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task; a key holding a third of the data (the placeholder caregiver)
would then be processed by a single task. Here each key's sequence is cut
into buckets that follow the order (for example the calendar day of the
ordering timestamp):

1. the window runs per (key, bucket), so a hot key is spread over many tasks;
2. a per-(key, bucket) summary (one row per non-empty bucket, produced by a
   partially aggregated group-by) gets the aggregate of all earlier buckets
   with a second, small window over buckets;
3. that offset is joined back on (key, bucket) and combined with the local
   result.

The bucket must be non-decreasing in the sequence order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    bucket: Column,
    value: Column,
    how: str,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the running ``how`` ('sum' or 'max') of ``value`` within ``by``.

    Covers all rows before the current one in ``order`` and, when
    ``inclusive``, the current row. NULL when nothing is covered.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    base = df.withColumn("_bkt", bucket).withColumn("_val", value)
    end = 0 if inclusive else -1
    local_w = Window.partitionBy(*by, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = base.withColumn("_local", agg("_val").over(local_w))
    summary = base.groupBy(*by, "_bkt").agg(agg("_val").alias("_btot"))
    before_w = Window.partitionBy(*by).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*by, "_bkt", agg("_btot").over(before_w).alias("_before"))
    d = d.join(summary, [*by, "_bkt"])
    if how == "sum":
        combined = F.when(
            F.col("_before").isNull() & F.col("_local").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_before", F.lit(0)) + F.coalesce("_local", F.lit(0)))
    else:
        combined = F.greatest("_before", "_local")
    return d.withColumn(name, combined).drop("_bkt", "_val", "_local", "_before")


def following(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row within ``by`` in ``order`` (NULL for the last)."""
    base = df.withColumn("_bkt", bucket).withColumn("_val", value).withColumn("_ord", F.struct(*order))
    local_w = Window.partitionBy(*by, "_bkt").orderBy(*order)
    d = base.withColumn("_local", F.lead("_val").over(local_w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(local_w).isNull()
    )
    summary = base.groupBy(*by, "_bkt").agg(F.min_by("_val", "_ord").alias("_bfirst"))
    next_w = Window.partitionBy(*by).orderBy("_bkt")
    summary = summary.select(*by, "_bkt", F.lead("_bfirst").over(next_w).alias("_next_first"))
    d = d.join(summary, [*by, "_bkt"])
    return d.withColumn(name, F.when(F.col("_is_last"), F.col("_next_first")).otherwise(F.col("_local"))).drop(
        "_bkt", "_val", "_ord", "_local", "_is_last", "_next_first"
    )
