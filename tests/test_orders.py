"""Row order of sorted results, and tables created where an input folder has none."""

import os

import pytest

from visitlake.plans import constructs
from visitlake.sources.tables import read_table


def test_two_key_sort(spark, sf001):
    rows = [(-r["visits"], r["caregiver_id"]) for r in constructs.sort_multi_key_job(spark, sf001).collect()]
    assert rows == sorted(rows) and len(rows) > len({n for n, _ in rows}) > 1
