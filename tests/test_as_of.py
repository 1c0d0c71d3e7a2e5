"""As-of joins equal looking every fact up by hand, also where a hot key is split."""

import datetime as dt
import random

import pytest

from visitlake.operators.as_of import as_of_join
from visitlake.plans.timelines import visits_by_status_at_time

DAY = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("hot_rows", [1_000_000, 50])
def test_every_fact_gets_the_version_of_its_time(spark, hot_rows):
    draw = random.Random(6)
    versions = []
    for key in "abcde":
        edges = [None, *sorted(DAY + dt.timedelta(days=draw.randint(0, 20)) for _ in range(draw.randint(0, 6))), None]
        versions += [(key, a, b, f"{key}{k}") for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    versions += [("late", DAY + dt.timedelta(days=5), None, "l0"), (None, None, None, "nobody")]
    facts = [
        (k, draw.choice(["a"] * 20 + ["b", "c", "d", "e", "late", "gone", None]), draw.choice([None] + [DAY + dt.timedelta(days=d) for d in range(22)]))
        for k in range(900)
    ]
    got = as_of_join(
        spark.createDataFrame(facts + facts[:3], "id long, key string, at timestamp_ntz"),
        spark.createDataFrame(versions, "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, name string"),
        "key", "at", ["name"], hot_rows,
    )

    def name(key, at):
        fits = [n for k, a, b, n in versions if k == key is not None and at and (a is None or a <= at) and (b is None or b > at)]
        return fits[0] if fits else None

    assert sorted(map(tuple, got.collect()), key=str) == sorted([(*f, name(*f[1:])) for f in facts + facts[:3]], key=str)


def test_status_then_and_now(spark):
    """Made-up profiles: one deactivated on day 10, the placeholder and a caregiver who isn't stored."""
    change = DAY + dt.timedelta(days=10)
    history = [("p1", "active", None, change, False), ("p1", " Gone", change, None, True), ("p0", None, None, None, True)]
    history = spark.createDataFrame(history, "profile_id string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")
    caregivers = spark.createDataFrame([("p0", "open"), ("p1", "ann")], "profile_id string, caregiver_id string")
    visits = [("v1", "ann", change - dt.timedelta(seconds=1)), ("v2", "ann", change), ("v3", "open", DAY), ("v4", "who", DAY)]
    visits = spark.createDataFrame(visits, "carelog_id string, caregiver_id string, start_datetime timestamp_ntz")
    got = {r["carelog_id"]: tuple(r)[1:] for r in visits_by_status_at_time(visits, caregivers, history).collect()}
    assert got == {"v1": ("ann", "active", " Gone"), "v2": ("ann", " Gone", " Gone"), "v3": ("open", None, None), "v4": ("who", None, None)}
