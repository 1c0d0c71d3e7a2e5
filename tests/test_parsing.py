"""Unit tests of the text-to-type rules and of exact rounding."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.functions import parsing as P


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_instants(spark):
    cases = {
        "2025-03-17 19:30:00": (dt.datetime(2025, 3, 17, 19, 30), False),
        "2025-03-17T19:20:44.948Z": (dt.datetime(2025, 3, 17, 19, 20, 44, 948000), False),
        "2024-03-01T10:00:00.123456+02:00": (dt.datetime(2024, 3, 1, 8, 0, 0, 123000), False),
        "2025-01-07T07:30:00-05:00": (dt.datetime(2025, 1, 7, 12, 30), False),
        "2025-03-17": (dt.datetime(2025, 3, 17), False),
        "2025-03-17 09:05": (dt.datetime(2025, 3, 17, 9, 5), False),
        "": (None, False),
        " ": (None, False),
        "\t": (None, False),
        "None": (None, False),
        None: (None, False),
        "2025-02-30 09:00:00": (None, True),
        "0000-00-00 00:00:00": (None, True),
        "31/03/2025 08:00": (None, True),
        "N/A": (None, True),
        "TBD": (None, True),
        "10:00:00": (None, True),
        "none": (None, True),
    }
    ts, bad = P.parse_instant(F.col("s"))
    rows = one_col(spark, list(cases)).select("s", ts.alias("ts"), bad.alias("bad")).collect()
    for r in rows:
        assert (r["ts"], r["bad"]) == cases[r["s"]], r["s"]


def test_dates_take_the_utc_day(spark):
    d, bad = P.parse_date(F.col("s"))
    r = one_col(spark, ["1990-05-01T23:30:00-02:00"]).select(d.alias("d"), bad.alias("b")).first()
    assert (r["d"], r["b"]) == (dt.date(1990, 5, 2), False)


def test_integers(spark):
    cases = {
        "2": (2, False), "2.0": (2, False), " 2": (2, False), "2abc": (2, False), "-1": (-1, False),
        "3.9": (3, False), "1e3": (1, False), "": (None, False), None: (None, False),
        "None": (None, True), "cancelled": (None, True), " ": (None, True), "99999999999": (None, True),
        "0": (0, False),
    }
    v, bad = P.parse_int(F.col("s"))
    for r in one_col(spark, list(cases)).select("s", v.alias("v"), bad.alias("b")).collect():
        assert (r["v"], r["b"]) == cases[r["s"]], r["s"]


def test_zero_id(spark):
    v, bad = P.parse_int(F.col("s"), zero_means_missing=True)
    got = {r["s"]: (r["v"], r["b"]) for r in one_col(spark, ["0", "00", "0.0", "12.0"]).select("s", v.alias("v"), bad.alias("b")).collect()}
    assert got == {"0": (None, False), "00": (0, False), "0.0": (0, False), "12.0": (12, False)}


def test_booleans(spark):
    strict = P.parse_bool(F.col("s"))
    lenient = P.parse_bool(F.col("s"), lenient=True)
    got = {r["s"]: (r["a"], r["b"]) for r in one_col(spark, ["True", "False", "true", "FALSE", "1", ""]).select(
        "s", strict.alias("a"), lenient.alias("b")).collect()}
    assert got == {"True": (True, True), "False": (False, False), "true": (None, True),
                   "FALSE": (None, False), "1": (None, None), "": (None, None)}


def reference_round(n: int, d: int) -> float:
    q = Fraction(n, d) * 100
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return sign * whole / 100


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)), min_size=1, max_size=30))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r["r"] for r in df.select(M.round_ratio("n", "d").alias("r")).collect()]
    assert got == [reference_round(n, d) for n, d in pairs]


def test_round_ratio_halves_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (1, 0)], "n long, d long")
    got = [r["r"] for r in df.select(M.round_ratio("n", "d").alias("r")).collect()]
    assert got == [0.13, -0.13, 0.01, None]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 5, 23, 0),), (dt.datetime(2025, 1, 6, 0, 0),)], "t timestamp_ntz")
    rows = df.select(M.week_start("t").alias("w"), M.day_name("t").alias("d"), M.time_period("t").alias("p")).collect()
    assert rows[0]["w"] == dt.datetime(2024, 12, 30) and rows[0]["d"] == "Sunday" and rows[0]["p"] == "Night/Early (23-5)"
    assert rows[1]["w"] == dt.datetime(2025, 1, 6) and rows[1]["d"] == "Monday"
