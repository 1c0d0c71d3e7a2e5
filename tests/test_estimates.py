"""Queries without a single right answer, checked against their stated laws:
exact brute force where one exists, held-out quality for the models."""

import datetime as dt
import math
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.plans import analytics
from visitlake.sources.tables import read_table


def test_duplicate_people_normalises_names(spark):
    # Made-up profiles: accents, case, padding, and names that must not match.
    bday = dt.date(1980, 5, 1)
    rows = [
        ("p1", "a1", "José", "Núñez", bday),
        ("p2", "a2", "  jose ", "NUNEZ", bday),
        ("p3", "a1", "Jose", "Nunez", dt.date(1980, 5, 2)),
        ("p4", "a1", "None", "Nunez", bday),
        ("p5", "a1", None, "Nunez", bday),
        ("p6", "a3", "JOSÉ", "nuñez", bday),
        ("p7", "a1", "Zoë", "Ångström", None),
    ]
    df = spark.createDataFrame(
        rows, "profile_id string, agency_id string, first_name string, last_name string, birthday_date date"
    )
    got = [tuple(r) for r in analytics.caregiver_duplicate_people(df).collect()]
    assert got == [("jose nunez", bday, 3, ["p1", "p2", "p6"], 3)]


def test_approx_distinct_caregivers_bounds(spark, sf001):
    cl = read_table(spark, sf001, "carelogs")
    got = analytics.approx_distinct_caregivers(cl)
    exact = cl.groupBy("agency_id", M.month_start().alias("month")).agg(F.count_distinct("caregiver_id").alias("n"))
    for r in got.join(exact, ["agency_id", "month"]).collect():
        if r["n"] < 100:
            assert r["approx_caregivers"] == r["n"]
        else:
            assert abs(r["approx_caregivers"] - r["n"]) <= 0.05 * r["n"]


def test_approx_percentiles_rank_error(spark, sf001):
    cl = read_table(spark, sf001, "carelogs")
    got = {r["agency_id"]: r for r in analytics.approx_duration_percentiles(cl).collect()}
    valid = cl.where(M.is_valid()).select("agency_id", M.us_to_minutes(M.actual_us()).alias("d")).collect()
    by_agency = {}
    for r in valid:
        by_agency.setdefault(r["agency_id"], []).append(r["d"])
    for agency, values in by_agency.items():
        values.sort()
        n = len(values)
        row = got[agency]
        assert row["valid_visits"] == n and row["p10"] <= row["p50"] <= row["p90"]
        for q, v in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (agency, q)


def test_audit_sample_is_reproducible_and_stratified(spark, sf001):
    cl = read_table(spark, sf001, "carelogs")
    one = {r["carelog_id"] for r in analytics.audit_sample_visits(cl).collect()}
    two = {r["carelog_id"] for r in analytics.audit_sample_visits(cl.repartition(7)).collect()}
    assert one == two
    sample = analytics.audit_sample_visits(cl)
    sizes = {r["agency_id"]: r["n"] for r in sample.groupBy("agency_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in cl.groupBy("agency_id").agg(F.count(F.lit(1)).alias("n")).collect():
        expected = max(1, 0.01 * r["n"])
        assert abs(sizes.get(r["agency_id"], 0) - expected) <= 4 * math.sqrt(0.01 * r["n"]) + 1
    assert sample.join(cl, ["carelog_id", "agency_id", "caregiver_id", "start_datetime"], "left_anti").count() == 0
