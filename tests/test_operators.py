"""Operators against brute force on small built inputs, including a hot key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from visitlake.operators.graphs import connected_components, walk_to_root
from visitlake.operators.percentiles import exact_percentiles
from visitlake.operators.sequences import following, running
from visitlake.plans import rules


def test_running_matches_plain_window_with_hot_key(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"
        t = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 30))
        rows.append((key, f"id{i:05d}", t, rnd.randrange(-5, 50)))
    df = spark.createDataFrame(rows, "k string, id string, t timestamp_ntz, v long")
    order = [F.col("t"), F.col("id")]
    w = Window.partitionBy("k").orderBy(*order)
    want = {
        r["id"]: (r["s"], r["m"], r["n"])
        for r in df.select(
            "id",
            F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
            F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
            F.lead("v").over(w).alias("n"),
        ).collect()
    }
    got = running(df, ["k"], order, F.to_date("t"), F.col("v"), "sum", "s")
    got = running(got, ["k"], order, F.to_date("t"), F.col("v"), "max", "m", inclusive=False)
    got = following(got, ["k"], order, F.to_date("t"), F.col("v"), "n")
    assert {r["id"]: (r["s"], r["m"], r["n"]) for r in got.collect()} == want


def test_components_match_brute_force(spark):
    links = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("e", "w"), ("f", "w"), ("g", "q")]
    df = spark.createDataFrame(links, "node string, key string")
    got = {r["node"]: r["label"] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e", "g": "g"}


def test_walk_ends(spark):
    # visit -> parent; made-up ids covering a root chain, a dangling parent and a cycle
    nodes = [("r", None), ("a", "r"), ("b", "a"), ("d", "missing"), ("x", "y"), ("y", "z"), ("z", "y"), ("s", "s")]
    df = spark.createDataFrame(nodes, "id string, parent string")
    got = {r["id"]: (r["root_id"], r["depth"], r["ended"]) for r in walk_to_root(df, "id", "parent").collect()}
    assert got == {
        "a": ("r", 1, "root"),
        "b": ("r", 2, "root"),
        "d": ("d", 0, "dangling"),
        "x": ("y", 2, "cycle"),
        "y": ("y", 1, "cycle"),
        "z": ("y", 1, "cycle"),
        "s": ("s", 0, "cycle"),
    }


def test_exact_percentiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v long")
    assert [round(x, 9) for x in exact_percentiles(df, "v", [0.1, 0.9])["percentiles"]] == [1.3, 7.9]
    rnd = random.Random(5)
    values = [rnd.randrange(0, 10**9) for _ in range(5000)] + [42] * 3000
    big = spark.createDataFrame([(v,) for v in values], "v long")
    got = exact_percentiles(big, "v", [0.1, 0.5, 0.9], buckets=64)["percentiles"]
    want = [r for r in big.select(F.percentile("v", [0.1, 0.5, 0.9]).alias("p")).first()["p"]]
    assert [round(x, 6) for x in got] == [round(x, 6) for x in want]


def test_dedup_partial_aggregation_before_shuffle(spark, sf001):
    from visitlake.plans import cleaning
    from visitlake.sources.tables import read_table

    plan = cleaning.dedup_first_wins(read_table(spark, sf001, "carelogs_csv"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan


def test_cleaning_profiles_scan_each_export_once(spark, sf001):
    # Only visit exports have integer columns.
    for profile, exports in ((rules.clean_empty_to_null_job, 2), (rules.clean_integer_job, 1), (rules.clean_timestamp_job, 2)):
        plan = profile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == exports
