"""Proposing caregivers for open shifts.

A shift can go to any suitable caregiver of its agency, so pairing all of them
would grow with the square of an agency. Instead the caregivers of an agency
are dealt into cells of bounded size. Each open shift asks one cell after the
other until somebody there is free; one task fills the shifts that ask in one
cell, one by one, so no caregiver is promised twice. Caregivers only ever get
busier, so a shift that a cell could not take never has to ask there again, and
one that asked in every cell is open because nobody could take it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.plans.workforce import contracted_time, is_placeholder
from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_NUMBERS = ("week", "began", "ended", "spare")


def open_shifts(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Visits of the placeholder caregiver that nobody clocked in to or cancelled, with a positive length."""
    placeholders = caregivers.where(is_placeholder()).select("caregiver_id")
    waiting = carelogs.where(M.is_missed() & ~M.is_cancelled() & (M.scheduled_us() > 0))
    return waiting.join(placeholders, "caregiver_id", "left_semi")


def fill_shifts(rows: pd.DataFrame) -> pd.DataFrame:
    """(id, caregiver_id) of the shifts that the caregivers of one cell can take.

    ``rows`` are spare microseconds of a caregiver in a week (kind 'spare'),
    times a caregiver is busy ('busy') and open shifts ('shift'). Shifts are
    filled by start; each goes to the free caregiver with the most spare time.
    """
    spare, busy, shifts = (rows[rows["kind"] == kind] for kind in ("spare", "busy", "shift"))
    people = pd.Index(spare["id"].unique())
    busy = busy[busy["id"].isin(people)]
    size = len(busy) + len(shifts)
    who, began, ended = (np.zeros(size, np.int64) for _ in range(3))
    who[: len(busy)], count = people.get_indexer(busy["id"]), len(busy)
    began[:count], ended[:count] = busy["began"], busy["ended"]
    free = {week: (people.get_indexer(part["id"]), part["spare"].to_numpy(np.int64).copy()) for week, part in spare.groupby("week")}
    taken = []
    for shift in shifts.sort_values(["began", "id"]).itertuples():
        staff, left = free.get(shift.week, (who[:0], who[:0]))
        length = shift.ended - shift.began
        able = left >= length
        if able.any():
            clash = who[:count][(began[:count] < shift.ended) & (ended[:count] > shift.began)]
            able &= ~np.isin(staff, clash)
        if able.any():
            chosen = int(np.argmax(np.where(able, left, -1)))
            left[chosen] -= length
            who[count], began[count], ended[count] = staff[chosen], shift.began, shift.ended
            count += 1
            taken.append((shift.id, people[staff[chosen]]))
    return pd.DataFrame(taken, columns=["carelog_id", "caregiver_id"], dtype=object)


def _told(rows: DataFrame, kind: str, id_col: str, *known: str) -> DataFrame:
    """Rows for ``fill_shifts``: the numbers that are ``known`` for this kind, the others NULL; cells are kept if there are any."""
    place = [c for c in ("agency_id", "cell", "cells") if c in rows.columns]
    numbers = [(F.col(c) if c in known else F.lit(None)).cast("long").alias(c) for c in _NUMBERS]
    return rows.select(*place, F.lit(kind).alias("kind"), F.col(id_col).alias("id"), *numbers)


def open_shift_assignment(caregivers: DataFrame, carelogs: DataFrame, contracts: DataFrame, cell_rows: int = 50_000) -> DataFrame:
    """(carelog_id, agency_id, caregiver_id) of every open shift, the caregiver NULL if nobody could take it as well.

    A proposed caregiver has an active profile in the shift's agency, no other
    visit or proposal at the time, and enough contracted time left in the week
    of the shift's start. A caregiver_id with active profiles in several
    agencies is proposed by the first of them only. ``cell_rows`` bounds how
    many rows about caregivers, and how many shifts, one task handles.
    """
    time = [F.unix_micros(F.col(c).cast("timestamp")).alias(n) for c, n in (("start_datetime", "began"), ("end_datetime", "ended"))]
    week = M.week_start().alias("week_start")
    week_no = F.unix_micros(F.col("week_start").cast("timestamp"))
    shifts = open_shifts(caregivers, carelogs).select("carelog_id", "agency_id", week, *time).withColumn("week", week_no)
    shifts = stored(shifts, "open-shifts")
    staff = (
        caregivers.where((F.lower(F.trim("status")) == "active") & ~is_placeholder())
        .groupBy("caregiver_id")
        .agg(F.min("agency_id").alias("agency_id"))
    )
    planned = carelogs.where(~M.is_cancelled() & (M.scheduled_us() > 0))
    load = planned.groupBy("caregiver_id", week).agg(M.exact_sum(M.scheduled_us()).alias("load"))
    left = F.col("contracted_us") - F.coalesce("load", F.lit(0))
    spare = (
        contracted_time(contracts, shifts.select("week_start").distinct())
        .join(staff, "caregiver_id")
        .join(shifts.select("agency_id", "week_start").distinct(), ["agency_id", "week_start"], "left_semi")
        .join(load, ["caregiver_id", "week_start"], "left")
        .select("agency_id", "caregiver_id", "week_start", left.cast("long").alias("spare"))
        .where("spare > 0")
    )
    spare = stored(spare, "spare-time")
    able = spare.select("caregiver_id", "agency_id").distinct()
    busy = planned.select("caregiver_id", *time).join(able, "caregiver_id")

    about = _told(spare.withColumn("week", week_no), "spare", "caregiver_id", "week", "spare")
    about = about.unionByName(_told(busy, "busy", "caregiver_id", "began", "ended"))
    about = stored(about, "staff-times")
    rows = about.groupBy("agency_id").agg(F.count("*").alias("n")).unionByName(shifts.groupBy("agency_id").agg(F.count("*").alias("n")))
    cells = rows.groupBy("agency_id").agg(F.ceil(F.max("n") / cell_rows).cast("long").alias("cells"))
    about = about.join(cells, "agency_id").withColumn("cell", F.pmod(F.xxhash64("id"), "cells"))
    # Shifts longer than anybody's spare time in that week need not ask.
    most = spare.groupBy("agency_id", "week_start").agg(F.max("spare").alias("most"))
    possible = shifts.join(most, ["agency_id", "week_start"]).where("ended - began <= most").join(cells, "agency_id")
    fillable = waiting = _told(possible, "shift", "carelog_id", "week", "began", "ended")
    taken = shifts.sparkSession.createDataFrame([], "carelog_id string, caregiver_id string")
    columns = ["agency_id", "cell", "kind", "id", *_NUMBERS]
    for turn in range(cells.agg(F.max("cells")).first()[0] or 0):
        asking = waiting.withColumn("cell", F.pmod(F.xxhash64("id") + turn, "cells")).where(F.col("cells") > turn)
        promised = taken.join(shifts, "carelog_id").join(cells, "agency_id")
        promised = promised.withColumns({"cell": F.pmod(F.xxhash64("caregiver_id"), "cells"), "spare": F.col("began") - F.col("ended")})
        used = _told(promised, "spare", "caregiver_id", "week", "spare")
        kept = _told(promised, "busy", "caregiver_id", "began", "ended")
        known = about.unionByName(used).unionByName(kept).select(*columns)
        asked = known.join(asking.select("agency_id", "cell").distinct(), ["agency_id", "cell"], "left_semi")
        found = (
            asked.unionByName(asking.select(*columns))
            .groupBy("agency_id", "cell")
            .applyInPandas(lambda part: fill_shifts(_netted(part)), "carelog_id string, caregiver_id string")
        )
        taken = stored(taken.unionByName(found), "proposals")
        waiting = fillable.join(taken, fillable["id"] == taken["carelog_id"], "left_anti")
        if waiting.isEmpty():
            break
    return shifts.select("carelog_id", "agency_id").join(taken, "carelog_id", "left")


def _netted(rows: pd.DataFrame) -> pd.DataFrame:
    """Spare time less what earlier proposals use, one row per caregiver and week."""
    spare = rows["kind"] == "spare"
    left = rows[spare].groupby(["kind", "id", "week"], as_index=False)["spare"].sum()
    return pd.concat([left, rows[~spare]])


@job
def open_shift_assignment_job(spark, folder: str) -> DataFrame:
    return open_shift_assignment(*(read_table(spark, folder, t) for t in ("caregivers", "carelogs", "caregiver_contracts")))
