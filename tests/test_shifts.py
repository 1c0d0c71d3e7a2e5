"""Open shifts: the rules every proposal keeps, on the data sets and on built rows."""

import datetime as dt
from collections import defaultdict

import pytest

from visitlake.plans.shifts import open_shift_assignment
from visitlake.sources.tables import read_table
from helpers import duck

MONDAY = dt.datetime(2025, 3, 3)


def broken_rules(con, proposals):
    """Every way in which proposals break a rule, found by comparing each shift with each caregiver."""
    contract = defaultdict(list)
    for caregiver, first, last, minutes, number in con.execute(
        "SELECT caregiver_id, valid_from, valid_to, weekly_minutes, contract_no FROM caregiver_contracts WHERE valid_from IS NOT NULL"
    ).fetchall():
        contract[caregiver].append((first, number, last, minutes))

    def contracted(caregiver, monday):
        valid = [c for c in contract[caregiver] if c[0] <= monday.date() and (c[2] is None or c[2] >= monday.date())]
        return dt.timedelta(minutes=max(0, max(valid)[3] or 0)) if valid else dt.timedelta()

    visits = con.execute(
        "SELECT carelog_id, caregiver_id, agency_id, start_datetime, end_datetime, clock_in_actual_datetime FROM carelogs "
        "WHERE coalesce(status, 9) NOT IN (0, -1) AND end_datetime > start_datetime"
    ).fetchall()
    people = con.execute("SELECT caregiver_id, agency_id, status, first_name, last_name FROM caregivers").fetchall()
    placeholder = {p[0] for p in people if p[3:] == ("Open", "Shift")}
    able = defaultdict(set)
    for caregiver, agency, status, *_ in people:
        if (status or "").strip(" ").lower() == "active" and caregiver not in placeholder:
            able[agency].add(caregiver)
    shifts = {v[0]: v for v in visits if v[1] in placeholder and v[5] is None}
    assert sorted(shifts) == sorted(p[0] for p in proposals)

    def week(start):
        return dt.datetime.combine(start.date() - dt.timedelta(days=start.weekday()), dt.time())

    booked, load = defaultdict(list), defaultdict(dt.timedelta)
    for _, caregiver, _, start, end, _ in visits:
        booked[caregiver].append((start, end))
        load[caregiver, week(start)] += end - start
    for shift, _, caregiver in proposals:
        if caregiver is not None:
            booked[caregiver].append(shifts[shift][3:5])
            load[caregiver, week(shifts[shift][3])] += shifts[shift][4] - shifts[shift][3]
    broken = []
    for shift, agency, caregiver in proposals:
        start, end = shifts[shift][3:5]
        if caregiver is None:
            for other in able[agency]:
                fits = load[other, week(start)] + end - start <= contracted(other, week(start))
                if fits and not any(a < end and start < b for a, b in booked[other]):
                    broken.append((shift, "open although free", other))
        elif caregiver not in able[agency] or load[caregiver, week(start)] > contracted(caregiver, week(start)):
            broken.append((shift, "not suitable", caregiver))
        elif sum(a < end and start < b for a, b in booked[caregiver]) != 1:
            broken.append((shift, "double-booked", caregiver))
    return broken


@pytest.mark.parametrize("cell_rows", [50_000, 40])
def test_proposals_keep_every_rule(spark, sf001, cell_rows):
    tables = [read_table(spark, sf001, t) for t in ("caregivers", "carelogs", "caregiver_contracts")]
    got = [tuple(r) for r in open_shift_assignment(*tables, cell_rows=cell_rows).collect()]
    assert any(r[2] for r in got)
    assert broken_rules(duck(sf001), got) == []


def built(spark, visits, contracts):
    """Made-up agency with the placeholder and two caregivers."""
    people = [("p0", "open", "a", "Open", "Shift", "active"), ("p1", "ann", "a", "Ann", "Lee", " Active "), ("p2", "bob", "b", "Bob", "Ray", "active")]
    caregivers = spark.createDataFrame(people, "profile_id string, caregiver_id string, agency_id string, first_name string, last_name string, status string")
    rows = [
        (f"v{k}", who, agency, MONDAY + dt.timedelta(hours=start), MONDAY + dt.timedelta(hours=end), None, status)
        for k, (who, agency, start, end, status) in enumerate(visits)
    ]
    kinds = "carelog_id string, caregiver_id string, agency_id string, start_datetime timestamp_ntz, end_datetime timestamp_ntz, "
    carelogs = spark.createDataFrame(rows, kinds + "clock_in_actual_datetime timestamp_ntz, status int")
    contracts = spark.createDataFrame(
        [(k, who, dt.date(2025, 1, 6), None, minutes) for k, (who, minutes) in enumerate(contracts)],
        "contract_no long, caregiver_id string, valid_from date, valid_to date, weekly_minutes int",
    )
    return caregivers, carelogs, contracts


@pytest.mark.parametrize("cell_rows", [1000, 1])
def test_overlapping_shifts_compete_for_one_caregiver(spark, cell_rows):
    visits = [("open", "a", 9, 12, 1), ("open", "a", 11, 13, None), ("open", "a", 13, 15, 1), ("open", "b", 9, 12, 1), ("open", "a", 20, 21, 0)]
    got = {r[0]: r[2] for r in open_shift_assignment(*built(spark, visits, [("ann", 600)]), cell_rows=cell_rows).collect()}
    assert set(got) == {"v0", "v1", "v2", "v3"} and got["v3"] is None and got["v2"] == "ann"
    assert {got["v0"], got["v1"]} == {None, "ann"}


def test_contracted_time_and_touching_visits(spark):
    visits = [("ann", "a", 6, 9, 2), ("open", "a", 9, 11, 1), ("open", "a", 30, 32, 1), ("ann", "a", 40, 50, -1), ("open", "a", 170, 172, 1)]
    got = {r[0]: r[2] for r in open_shift_assignment(*built(spark, visits, [("ann", 300)])).collect()}
    assert sorted([got["v1"], got["v2"]], key=str) == [None, "ann"] and got["v4"] == "ann"
    assert {r[2] for r in open_shift_assignment(*built(spark, visits, [])).collect()} == {None}
