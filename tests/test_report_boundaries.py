"""Report thresholds at their edges, on small visit tables built here (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from visitlake.schema import CAREGIVERS

T0 = dt.datetime(2025, 3, 3, 9, 0)  # a Monday


@pytest.fixture()
def carers(spark):
    rows = [("p1", "f1", "a1", None, "c1", None, "Ann", "Lee", None, None, None, None, None, None, None, None, None, "active"),
            ("p2", "f1", "a1", None, "c2", None, "Bo", None, None, None, None, None, None, None, None, None, None, "active")]
    return spark.createDataFrame(rows, CAREGIVERS.schema)


def visit(i, cg, start, end=None, cin=None, cout=None, status=2, doc=None):
    return (f"v{i}", "f1", "a1", cg, None, start, end or start + dt.timedelta(hours=1), cin, cout, None, None,
            status, False, doc, None)


def test_duration_sums_pass_the_64_bit_limit(spark):
    from visitlake.functions import measures as M

    long_visits = spark.range(4).select(F.lit(2**62).alias("us"))
    assert int(long_visits.agg(M.exact_sum("us").alias("us")).first().us) == 2**64
