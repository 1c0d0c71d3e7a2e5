"""Exact, linearly interpolated percentiles over very large columns.

Spark's ``percentile`` aggregate merges a map of every distinct value into
one task, which does not survive billions of distinct values. Here the column
is first reduced to a distributed value histogram (one shuffle by value).
The wanted ranks are then located by counting the histogram in at most
``buckets`` equal-width value ranges (one distributed aggregation whose small,
bounded result is read back), narrowing to the ranges that hold the ranks,
and finally ranking the distinct values inside those ranges. Only bucket
counts and at most ``buckets`` distinct values per wanted rank ever reach
the driver, however large the input.
"""

from __future__ import annotations

import bisect
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _locate(hist: DataFrame, targets: list[int], lo: int, hi: int, buckets: int) -> dict[int, int]:
    """Values at the given 0-based ranks among histogram entries within ``[lo, hi]``."""
    part = hist.where((F.col("v") >= lo) & (F.col("v") <= hi))
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    rows = sorted(
        part.groupBy(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).alias("b"))
        .agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("k"))
        .collect()
    )
    cum, total = [], 0
    for r in rows:
        total += r["c"]
        cum.append(total)
    out: dict[int, int] = {}
    chosen: dict[int, list[tuple[int, int]]] = {}
    for t in targets:
        i = bisect.bisect_right(cum, t)
        before = cum[i - 1] if i else 0
        chosen.setdefault(i, []).append((t, t - before))
    small, large = [], []
    for i, items in chosen.items():
        b = int(rows[i]["b"])
        b_lo, b_hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
        (small if rows[i]["k"] <= buckets or width == 1 else large).append((b_lo, b_hi, items))
    if small:
        cond = F.lit(False)
        for b_lo, b_hi, _ in small:
            cond = cond | F.col("v").between(b_lo, b_hi)
        values = sorted((int(r["v"]), int(r["c"])) for r in part.where(cond).collect())
        for b_lo, b_hi, items in small:
            in_range = [(v, c) for v, c in values if b_lo <= v <= b_hi]
            run, acc = [], 0
            for _, c in in_range:
                acc += c
                run.append(acc)
            for t, local in items:
                out[t] = in_range[bisect.bisect_right(run, local)][0]
    for b_lo, b_hi, items in large:
        found = _locate(part, [local for _, local in items], b_lo, b_hi, buckets)
        for t, local in items:
            out[t] = found[local]
    return out


def histogram(df: DataFrame, value: str) -> DataFrame:
    """(v, c): each value of an integer column and how often it occurs; NULLs are left out."""
    return df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("long").alias("v")).agg(F.count(F.lit(1)).alias("c"))


def exact_percentiles(df: DataFrame, value: str, probs: list[float], buckets: int = 65536) -> dict:
    """Continuous percentiles of an integer column, exactly as PERCENTILE_CONT.

    Returns ``{"n": count, "sum": sum, "percentiles": [...]}``; percentiles
    are None when the column has no non-NULL value.
    """
    hist = histogram(df, value).persist()
    try:
        return histogram_percentiles(hist, probs, buckets)
    finally:
        hist.unpersist()


def histogram_percentiles(hist: DataFrame, probs: list[float], buckets: int = 65536) -> dict:
    """As ``exact_percentiles``, from a stored or cached ``histogram``, which is read several times."""
    stats = hist.agg(
        F.sum("c").alias("n"),
        F.sum(F.col("v").cast("decimal(38,0)") * F.col("c")).alias("s"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).first()
    n = int(stats["n"] or 0)
    if n == 0:
        return {"n": 0, "sum": None, "percentiles": [None for _ in probs]}
    positions = [p * (n - 1) for p in probs]
    ranks = sorted({r for pos in positions for r in (math.floor(pos), math.ceil(pos))})
    at = _locate(hist, ranks, int(stats["lo"]), int(stats["hi"]), buckets)
    out = []
    for pos in positions:
        below, above = math.floor(pos), math.ceil(pos)
        v_lo, v_hi = at[below], at[above]
        out.append(float(v_lo) if above == below else v_lo + (v_hi - v_lo) * (pos - below))
    return {"n": n, "sum": int(stats["s"]), "percentiles": out}
