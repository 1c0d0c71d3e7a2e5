"""Archiving old visits: which visits close, and that a stop at any write loses and doubles none."""

import datetime as dt

import pytest
from helpers import duck

from visitlake.plans import archive as A
from visitlake.plans.identity import split_chain_roots
from visitlake.schema import CARELOGS
from visitlake.session import run_folder
from visitlake.sources import tables as TB

ARCHIVED_SQL = """
WITH RECURSIVE staying AS (
    SELECT carelog_id, parent_id FROM carelogs WHERE start_datetime >= TIMESTAMP '2025-03-03'
    UNION
    SELECT v.carelog_id, v.parent_id FROM carelogs v JOIN staying s ON v.carelog_id = s.parent_id
)
SELECT carelog_id, date_trunc('month', start_datetime)::DATE FROM carelogs WHERE carelog_id NOT IN (SELECT carelog_id FROM staying)
"""


def built(spark, chains):
    """Visits made up for the test: (id, parent, whether it began before the cutoff)."""
    old, new = A.CUTOFF - dt.timedelta(days=40), A.CUTOFF
    rows = [tuple({"carelog_id": v, "parent_id": up, "start_datetime": old if early else new}.get(c) for c in CARELOGS.names) for v, up, early in chains]
    return spark.createDataFrame(rows, CARELOGS.schema)


def test_visits_close_with_all_their_descendants(spark):
    chains = [("a", None, True), ("b", "a", True), ("c", "b", False), ("d", None, True), ("e", "d", True), ("f", "gone", True)]
    chains += [("x", "y", True), ("y", "z", True), ("z", "x", False), ("p", "q", True), ("q", "p", True), ("s", "s", True), ("t", "a", True)]
    chains += [(f"n{k}", f"n{k - 1}" if k else None, k < 299) for k in range(300)]
    got = {r["carelog_id"] for r in A.closed_visits(built(spark, chains)).collect()}
    assert got == {"d", "e", "f", "p", "q", "s", "t"}


def test_archived_visits_of_the_data_set(spark, sf001):
    visits = TB.read_table(spark, sf001, "carelogs")
    got = [tuple(r) for r in A.closed_visits(visits).select("carelog_id", "archive_month").collect()]
    assert sorted(got) == sorted(duck(sf001).execute(ARCHIVED_SQL).fetchall()) and got


@pytest.mark.parametrize("renames", [0, 1, 2, 3, 4])
def test_a_stop_at_any_commit_is_made_good(spark, sf001, monkeypatch, renames):
    visits = TB.read_table(spark, sf001, "carelogs").select(*CARELOGS.names).where("carelog_id < '2'")
    run = run_folder(spark, "test-archive")
    live, archive = f"{run}/live", f"{run}/archive"
    TB.seed_table(visits, live)
    TB.create_table_if_absent(spark, archive, A.ARCHIVE)
    done, rename = [], TB._rename

    def stopping(*args):
        if len(done) == renames:
            raise KeyboardInterrupt
        done.append(args)
        rename(*args)

    monkeypatch.setattr(TB, "_rename", stopping)
    if renames < 4:
        with pytest.raises(KeyboardInterrupt):
            A.archive_old_visits(spark, live, archive)
    monkeypatch.setattr(TB, "_rename", rename)
    for _ in range(2):  # the second run moves nothing
        moved = A.archive_old_visits(spark, live, archive)
        left = TB.read_managed(spark, live, CARELOGS.schema)
        both = left.unionByName(moved.drop("archive_month"))
        assert both.exceptAll(visits).isEmpty() and visits.exceptAll(both).isEmpty()
        assert sorted(r[0] for r in moved.select("carelog_id").collect()) == sorted(
            r[0] for r in A.closed_visits(visits).select("carelog_id").collect()
        )
    if renames == 4:
        roots = split_chain_roots(visits).join(left, "carelog_id", "left_semi")
        assert roots.exceptAll(split_chain_roots(left)).isEmpty()
        month = dt.date(2025, 2, 1)
        assert A.read_archive(spark, archive, month).count() == moved.where(moved["archive_month"] == month).count() > 0
