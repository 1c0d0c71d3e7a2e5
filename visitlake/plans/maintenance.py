"""Table maintenance jobs: strict loads, merges, status history, landing audits,
agency-partitioned copies and the report run.

Every job that produces a table writes it below the run folder of the
session's checkpoint root, in one atomic commit, and returns what a reader of
that table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlake.plans import reports
from visitlake.plans.cleaning import (
    ORDER,
    clean_caregivers,
    clean_carelogs,
    last_per_key,
    missing_schedule,
    typed_export,
)
from visitlake.plans.loading import load_strict_from_raw, unknown_caregivers
from visitlake.schema import CAREGIVERS, CARELOGS, EXPORT_META, TableSpec
from visitlake.session import job, run_folder, stored
from visitlake.sources import tables as TB


def merge_latest(stored: DataFrame, latest: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows without a newer record, plus the newer records (replacing or adding)."""
    keep = stored.select(*spec.names).join(latest.select(spec.key).hint("merge"), spec.key, "left_anti")
    return keep.unionByName(latest.select(*spec.names))


def caregiver_upsert_latest(caregivers_csv: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Merge the caregiver snapshot so the newest exported values win.

    Records with an invalid integer or a missing required id are ignored.
    A newest record is dropped when its caregiver_id belongs to another
    stored profile or to another newest record, so caregiver_id stays unique.
    """
    ok = F.col("bad_integer") == F.lit(False)
    for c in CAREGIVERS.required:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != "")
    cleaned = clean_caregivers(caregivers_csv).where(ok)
    taken = last_per_key(cleaned, "profile_id", CAREGIVERS.names + ORDER)
    owners = caregivers.select("caregiver_id", F.col("profile_id").alias("_owner"))
    foreign = taken.join(owners, "caregiver_id").where(F.col("_owner") != F.col("profile_id")).select("profile_id")
    shared = taken.groupBy("caregiver_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    accepted = (
        taken.join(foreign, "profile_id", "left_anti")
        .join(shared.select("caregiver_id"), "caregiver_id", "left_anti")
    )
    return merge_latest(caregivers, accepted, CAREGIVERS)


def carelog_upsert_latest(carelogs_csv: DataFrame, caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Merge visit exports so the latest export of each visit wins.

    Visits that name no caregiver or an unknown one are ignored. Unknown ids
    are few, so looking for them spares the tasks a list of all caregivers.
    """
    valid = (F.col("bad_integer") == F.lit(False)) & F.col("caregiver_id").isNotNull()
    cleaned = stored(clean_carelogs(carelogs_csv).where(valid).select(*CARELOGS.names, *EXPORT_META), "cleaned_visits")
    unknown = stored(unknown_caregivers(cleaned, caregivers), "unknown_caregivers")
    latest = last_per_key(cleaned.join(unknown, "caregiver_id", "left_anti"), "carelog_id", CARELOGS.names + ORDER)
    return merge_latest(carelogs, latest, CARELOGS)


def caregiver_status_history(caregivers_csv: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Status versions per profile with validity periods, instead of overwriting.

    The stored status is the first version (valid_from unknown); each
    snapshot record (first per profile and file) that changes the status
    opens a new version.
    """
    snap_cols = ["profile_id", "status", *EXPORT_META]
    cleaned = clean_caregivers(caregivers_csv)
    per_file = (
        cleaned.groupBy("profile_id", "source_file")
        .agg(F.min_by(F.struct(*[F.col(c) for c in snap_cols]), F.struct(*[F.col(c) for c in ORDER])).alias("r"))
        .select("r.*")
    )
    events = caregivers.select(
        "profile_id",
        "status",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("long").alias("record_no"),
    ).unionByName(
        per_file.select(
            "profile_id",
            "status",
            F.col("exported_at").alias("valid_from"),
            F.lit(1).alias("_src"),
            "exported_at",
            "source_file",
            "record_no",
        )
    )
    w = Window.partitionBy("profile_id").orderBy("_src", *ORDER)
    changed = events.withColumn("_prev", F.lag("status").over(w)).withColumn("_i", F.row_number().over(w)).where(
        (F.col("_i") == 1) | ~F.col("status").eqNullSafe(F.col("_prev"))
    )
    w2 = Window.partitionBy("profile_id").orderBy("_src", *ORDER)
    return changed.select(
        "profile_id",
        "status",
        "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
        F.lead(F.lit(1)).over(w2).isNull().alias("is_current"),
    )


def export_file_audit(caregivers_csv: DataFrame, carelogs_csv: DataFrame) -> DataFrame:
    """Per export file: records, blanks, short records, repeated keys, strict drops and start range."""

    def one(raw: DataFrame, spec: TableSpec) -> DataFrame:
        kept = ~F.col("_blank") & F.col("_invalid_field").isNull() & ~missing_schedule(spec)
        start = F.when(kept, F.col("start_datetime")) if spec.schedule else F.lit(None).cast("timestamp_ntz")
        short = F.greatest(*[F.col(f"_raw_{c}").isNull() for c in spec.header])
        told = {"exported_at": F.col("exported_at"), "_key": F.col(f"_raw_{spec.key}"), "_blank": F.col("_blank"), "_short": short, "_kept": kept, "_start": start}
        position = ["source_file", "record_no"]
        # Only what is counted moves, not the records: dealt by position, then by key.
        once = (
            typed_export(raw, spec)
            .select(*position, *(c.alias(name) for name, c in told.items()))
            .repartition(*position)
            .groupBy(*position)
            .agg(F.count(F.lit(1)).alias("_copies"), *(F.first(name).alias(name) for name in told))
        )
        by_key = once.groupBy("source_file", "_key").agg(
            F.max("exported_at").alias("exported_at"),
            F.count(F.lit(1)).alias("records"),
            F.max(F.col("_copies") > 1).alias("landed_twice"),
            F.count_if("_blank").alias("blank"),
            F.count_if("_short").alias("short"),
            F.count_if(~F.col("_blank") & ~F.col("_kept")).alias("dropped"),
            F.min("_start").alias("min_start"),
            F.max("_start").alias("max_start"),
        )
        repeats = F.greatest(F.col("records") - F.col("blank") - 1, F.lit(0))
        return by_key.groupBy(F.lit(spec.name).alias("table_name"), "source_file").agg(
            F.max("exported_at").alias("exported_at"),
            F.sum("records").alias("records"),
            F.max("landed_twice").alias("landed_twice"),
            F.sum("blank").alias("blank"),
            F.sum("short").alias("short"),
            F.sum(repeats).alias("repeated_keys"),
            F.sum("dropped").alias("dropped"),
            F.min("min_start").alias("min_start"),
            F.max("max_start").alias("max_start"),
        )

    return one(caregivers_csv, CAREGIVERS).unionByName(one(carelogs_csv, CARELOGS))


# ------------------------------------------------------------------ job wrappers


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [TB.read_table(spark, folder, n) for n in names]


@job
def load_caregivers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict caregiver load beside the stored table; the table afterwards."""
    (raw,) = _read(spark, folder, "caregivers_csv")
    run = run_folder(spark, "load_caregivers")
    target = f"{run}/caregivers"
    TB.create_table_if_absent(spark, target, CAREGIVERS.schema, TB.table_path(folder, "caregivers"))
    load_strict_from_raw(spark, CAREGIVERS, raw, target, f"{run}/work")
    return TB.read_managed(spark, target, CAREGIVERS.schema)


@job
def load_carelogs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict visit load beside the stored table; the visit table afterwards."""
    raw, caregivers = _read(spark, folder, "carelogs_csv", "caregivers")
    run = run_folder(spark, "load_carelogs")
    target = f"{run}/carelogs"
    TB.create_table_if_absent(spark, target, CARELOGS.schema, TB.table_path(folder, "carelogs"))
    load_strict_from_raw(
        spark, CARELOGS, raw, target, f"{run}/work", parent_keys=caregivers.select("caregiver_id")
    )
    return TB.read_managed(spark, target, CARELOGS.schema)


def _write_and_read(df: DataFrame, name: str, spec: TableSpec) -> DataFrame:
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/{spec.name}"
    TB.replace_folder_atomic(df, path)
    return spark.read.schema(spec.schema).parquet(path)


@job
def caregiver_upsert_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    raw, stored = _read(spark, folder, "caregivers_csv", "caregivers")
    return _write_and_read(caregiver_upsert_latest(raw, stored), "caregiver_upsert", CAREGIVERS)


@job
def carelog_upsert_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    raw, caregivers, stored = _read(spark, folder, "carelogs_csv", "caregivers", "carelogs")
    return _write_and_read(carelog_upsert_latest(raw, caregivers, stored), "carelog_upsert", CARELOGS)


@job
def caregiver_status_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status history appended to a history table, read back."""
    raw, stored = _read(spark, folder, "caregivers_csv", "caregivers")
    history = caregiver_status_history(raw, stored)
    path = f"{run_folder(spark, 'status_history')}/caregiver_status_history"
    TB.create_table_if_absent(spark, path, history.schema)
    TB.append_atomic(history, path)
    return TB.read_managed(spark, path, history.schema)


@job
def export_file_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_file_audit(*_read(spark, folder, "caregivers_csv", "carelogs_csv"))


@job
def load_partitioned_by_agency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored visits partitioned by agency_id and read the folder back.

    Rows are spread over several writers per agency (a hash of the visit id)
    so the largest agency is not written by one task.
    """
    (carelogs,) = _read(spark, folder, "carelogs")
    path = f"{run_folder(spark, 'carelogs_by_agency')}/carelogs"
    salt = F.pmod(F.xxhash64("carelog_id"), F.lit(8))
    (
        carelogs.repartition("agency_id", salt)
        .write.partitionBy("agency_id")
        .parquet(path)
    )
    return spark.read.schema(CARELOGS.schema).parquet(path).select(*CARELOGS.names)


@job
def reports_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the nine reports, replace each report's output folder, count the rows written."""
    caregivers, carelogs = _read(spark, folder, "caregivers", "carelogs")
    out = run_folder(spark, "reports")
    rows = []
    for name, fn in reports.REPORTS.items():
        path = f"{out}/{name}"
        TB.replace_folder_atomic(fn(caregivers, carelogs), path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report_name string, rows_written bigint")
