"""Loads: all-or-nothing strict loads, idempotent reruns, atomic appends, lenient metrics."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from visitlake.plans import cleaning
from visitlake.plans.maintenance import carelog_upsert_latest
from visitlake.schema import CAREGIVERS, CARELOGS, export_schema
from visitlake.session import checkpoint_root
from visitlake.sources import tables as TB

EXPORTED = dt.datetime(2025, 7, 1, 3, 0)


def caregiver_export(spark, rows):
    """Raw caregiver export rows; every value is made up for the test."""
    base = {c: "" for c in CAREGIVERS.header}
    records = []
    for i, r in enumerate(rows, start=1):
        rec = {**base, "franchisor_id": "f1", "agency_id": "a1", "status": "active", **r}
        records.append(tuple(rec[c] for c in CAREGIVERS.header) + ("file1.csv", i, EXPORTED))
    return spark.createDataFrame(records, export_schema(CAREGIVERS))


def carelog_export(spark, rows):
    """Raw visit export rows; every value is made up for the test."""
    base = {c: "" for c in CARELOGS.header}
    records = []
    for i, r in enumerate(rows, start=1):
        rec = {**base, "franchisor_id": "f1", "agency_id": "a1", "start_datetime": "2025-03-01 08:00:00",
               "end_datetime": "2025-03-01 10:00:00", **r}
        records.append(tuple(rec[c] for c in CARELOGS.header) + ("visits1.csv", i, EXPORTED))
    return spark.createDataFrame(records, export_schema(CARELOGS))


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_interrupted_append_is_invisible(spark):
    target = fresh(spark, "t")
    TB.create_table_if_absent(spark, target, CARELOGS.schema)
    rows = spark.createDataFrame([], CARELOGS.schema).unionByName(
        carelog_export(spark, [{"carelog_id": "v1", "caregiver_id": "c1"}]).transform(
            lambda d: cleaning.clean(d, CARELOGS)).select(*CARELOGS.names))
    staging = TB.begin_append(rows, target)
    assert TB.read_managed(spark, target, CARELOGS.schema).count() == 0
    TB.commit_append(spark, staging)
    assert TB.read_managed(spark, target, CARELOGS.schema).count() == 1


def test_cleaning_partitions_every_landed_record(spark, sf001):
    for name, spec in (("caregivers_csv", CAREGIVERS), ("carelogs_csv", CARELOGS)):
        raw = TB.read_table(spark, sf001, name)
        kept = cleaning.clean(raw, spec).count()
        rejected = cleaning.strict_rejects(raw, spec).count()
        blank = cleaning.blank_records(raw, spec).count()
        assert kept + rejected + blank == raw.count()


def test_dedup_keeps_first_in_export_order(spark, sf001):
    raw = TB.read_table(spark, sf001, "carelogs_csv")
    first = cleaning.dedup_first_wins(raw)
    assert first.count() == first.select("carelog_id").distinct().count()
    cleaned = cleaning.clean_carelogs(raw)
    earliest = cleaned.groupBy("carelog_id").agg(F.min(F.struct("exported_at", "source_file", "record_no")).alias("o"))
    joined = first.join(earliest, "carelog_id")
    assert joined.where((F.col("o.source_file") != F.col("source_file")) | (F.col("o.record_no") != F.col("record_no"))).count() == 0


def test_rejects_table_is_replaced_by_a_second_run(spark, sf001):
    from visitlake.plans.cleaning import reject_invalid_rows, reject_invalid_rows_job
    from visitlake.session import run_folder

    table = f"{run_folder(spark, 'test-rejects')}/rejects"
    want = reject_invalid_rows(*(spark.read.parquet(f"{sf001}/{t}_csv.parquet") for t in ("caregivers", "carelogs")))
    for _ in range(2):
        assert reject_invalid_rows_job(spark, sf001, table).count() == want.count() > 0
        kept = spark.read.option("recursiveFileLookup", "true").schema(want.schema).parquet(table)
        assert kept.exceptAll(want).isEmpty() and want.exceptAll(kept).isEmpty()


def test_new_visits_are_exchanged_once(spark):
    """Picking the first record of a visit leaves the records where the join with stored visits needs them."""
    visits = carelog_export(spark, [{"carelog_id": "v1", "caregiver_id": "c1"}])
    first = cleaning.first_per_key(visits, "carelog_id", ["carelog_id", "documentation"])
    plan = first.join(visits.select("carelog_id").hint("merge"), "carelog_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_merging_visits_sends_no_list_of_keys_to_every_task(spark):
    """Visits of unknown caregivers, or of none, are left out without a broadcast of all caregivers or visits."""
    folder = fresh(spark, "merge")
    stored = [("c1", "v1"), ("c1", "v2")]
    visits = spark.createDataFrame(stored, "caregiver_id string, carelog_id string")
    visits = visits.select(*[F.col(c) if c in visits.columns else F.lit(None).cast(CARELOGS.schema[c].dataType).alias(c) for c in CARELOGS.names])
    TB.seed_table(visits, f"{folder}/visits")
    visits.select("caregiver_id").write.parquet(f"{folder}/caregivers")
    exports = carelog_export(spark, [
        {"carelog_id": "v2", "caregiver_id": "c1", "documentation": "earlier"},
        {"carelog_id": "v2", "caregiver_id": "c1", "documentation": "later"},
        {"carelog_id": "v3", "caregiver_id": "c9"},
        {"carelog_id": "v4", "caregiver_id": None},
    ])
    merged = carelog_upsert_latest(exports, spark.read.parquet(f"{folder}/caregivers"), TB.read_managed(spark, f"{folder}/visits", CARELOGS.schema))
    assert sorted((r["carelog_id"], r["documentation"]) for r in merged.collect()) == [("v1", None), ("v2", "later")]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and "rightHint=(strategy=merge)" in plan
