"""Exports with local wall-clock times and day-first dates."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from visitlake.plans.cleaning import clean, typed_export
from visitlake.schema import CARELOGS
from visitlake.sources.tables import read_table

NEW_YORK = "America/New_York"

# What a start time means in New York, made up around the clock changes of 2025.
TIMES = {
    "2025-03-09 01:30": "2025-03-09 06:30",
    "2025-03-09 02:30": "2025-03-09 07:30",  # skipped
    "2025-03-09T03:30:00": "2025-03-09 07:30",
    "2025-11-02 01:30": "2025-11-02 05:30",  # repeated
    "2025-11-02 02:30": "2025-11-02 07:30",
    "09/03/2025 02:30": "2025-03-09 07:30",
    "31/12/2024 23:00": "2025-01-01 04:00",
    "2025-07-01": "2025-07-01 00:00",
    "2025-07-01 08:00Z": "2025-07-01 08:00",
    "2025-07-01 08:00+02:00": "2025-07-01 06:00",
    "30/02/2025 08:00": None,
    "31/03/2025": None,
    "2025-02-30 09:00:00": None,
    "31/03/2025 08:00Z": None,
}


def test_clock_changes_and_day_first_dates(spark):
    rows = [tuple({"carelog_id": t, "start_datetime": t, "end_datetime": "2025-07-01"}.get(c) for c in CARELOGS.header) for t in TIMES]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CARELOGS.header))
    raw = raw.withColumns({"source_file": F.lit("f"), "record_no": F.lit(1).cast("long"), "exported_at": F.lit(None).cast("timestamp_ntz")})
    typed = typed_export(raw, CARELOGS, zone=NEW_YORK, day_first=True)
    got = {r["carelog_id"]: (r["start_datetime"], r["_invalid_field"]) for r in typed.collect()}
    assert got == {t: (at and dt.datetime.fromisoformat(at), None if at else "start_datetime") for t, at in TIMES.items()}


def test_every_time_of_the_data_set(spark, sf001):
    raw = read_table(spark, sf001, "carelogs_csv")
    typed = typed_export(raw, CARELOGS, zone=NEW_YORK, day_first=True)
    for text, got in typed.select("_raw_clock_in_actual_datetime", "clock_in_actual_datetime").distinct().collect():
        iso = re.sub(r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$", r"\3-\2-\1 \4", text or "")
        try:
            at = dt.datetime.fromisoformat(iso)
        except ValueError:
            assert got is None, text
            continue
        if at.tzinfo is None:
            at = at.replace(tzinfo=ZoneInfo(NEW_YORK) if len(iso) > 10 else dt.timezone.utc)
        at = at.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert got == at.replace(microsecond=at.microsecond // 1000 * 1000), text


def test_utc_and_no_further_form_change_nothing(spark, sf001):
    raw = read_table(spark, sf001, "carelogs_csv")
    usual, same, local = clean(raw, CARELOGS), clean(raw, CARELOGS, zone="UTC"), clean(raw, CARELOGS, zone=NEW_YORK, day_first=True)
    assert usual.exceptAll(same).isEmpty() and same.exceptAll(usual).isEmpty()
    assert local.count() > usual.count() and local.columns == usual.columns
