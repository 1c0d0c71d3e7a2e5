"""Typing and cleaning of the raw caregiver and visit exports.

A landed export holds every CSV field as text plus ``source_file``,
``record_no`` and ``exported_at``. ``typed_export`` turns it into typed columns
in one projection and adds flags for blank records, invalid dates and
invalid integers. The user-level jobs (strict cleaning, rejects, blank and
short records, domain and NOT NULL checks) are filters and unpivots of that
one projection, so each runs as a single map-only stage over the export.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions import parsing as P
from visitlake.schema import CAREGIVERS, CARELOGS, EXPORT_META, TableSpec
from visitlake.session import job, run_folder
from visitlake.sources import tables as TB

ORDER = ["exported_at", "source_file", "record_no"]


def _flag(name: str) -> str:
    return f"_bad_{name}"


def _raw(name: str) -> str:
    return f"_raw_{name}"


def is_blank_record(spec: TableSpec) -> Column:
    """Every export field NULL, empty or whitespace only."""
    return F.concat_ws("", *[F.col(c) for c in spec.header]).rlike(P.BLANK_PATTERN)


def _stage(df: DataFrame, name: str) -> DataFrame:
    """End a parse stage with a row-count observation.

    The observation is a plan boundary: the optimizer neither merges the
    projections on both sides nor pushes later filters into this stage, so
    each part of a parse is evaluated once per row and every generated
    method stays within the limits of whole-stage code generation.
    """
    return df.observe(f"{name}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def spread(df: DataFrame, bytes_per_task: int = 1 << 20) -> DataFrame:
    """Spread a scan over more tasks when it has too few for its size.

    Text parsing is CPU-bound; an export stored as a few large row groups
    would otherwise be parsed by a few tasks. The target is about
    ``bytes_per_task`` of input (by the optimizer's size estimate) per task,
    at most the session's parallelism. Inputs that already split into that
    many partitions are left as they are, so large inputs pay no shuffle.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    target = min(df.sparkSession.sparkContext.defaultParallelism, max(1, -(-size // bytes_per_task)))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def typed_export(
    raw: DataFrame, spec: TableSpec, lenient: bool = False, zone: str | None = None, day_first: bool = False
) -> DataFrame:
    """Typed columns of an export plus flags, raw text and export position.

    Date-times without an offset are UTC, or wall-clock times of ``zone``;
    dates without a time are midnight UTC either way. ``day_first`` also
    accepts ``DD/MM/YYYY HH:MM``.

    Added columns: ``_blank`` (all fields blank), ``_bad_<col>`` per date and
    integer column, ``_raw_<col>`` per export column, ``bad_integer``,
    ``_invalid_field`` / ``_invalid_value`` (first invalid date in header
    order, strict rules) and the export metadata columns.

    Dates and timestamps are parsed in stages (parts, then value, then flag),
    each its own projection, so every sub-result is computed once per row and
    each generated method stays small enough for whole-stage code generation.
    """
    dates = spec.columns_with("date", "timestamp")
    ints = spec.columns_with("int", "zero_id")
    raws = [F.col(c).alias(_raw(c)) for c in spec.header]
    meta = [F.col(m) for m in EXPORT_META]
    stage1 = [F.col(c) for c in spec.header]
    for c in dates:
        text = P.day_first_as_iso(F.col(c)) if day_first else F.col(c)
        parts = P.instant_parts(text)
        stage1 += [parts[k].alias(f"_{k}_{c}") for k in ("missing", "ok", "core", "offset")]
        if zone:  # a time, with neither Z nor an offset cut off
            stage1.append(((F.length(text) >= 16) & (parts["core"] == text)).alias(f"_local_{c}"))
    parts_df = _stage(spread(raw).select(*stage1, *meta, is_blank_record(spec).alias("_blank")), f"{spec.name}_parts")
    stage2 = [F.col(c) for c in spec.header] + [F.col(f"_missing_{c}") for c in dates]
    for c in dates:
        ts = P.instant_from_parts(F.col(f"_ok_{c}"), F.col(f"_core_{c}"), F.col(f"_offset_{c}"))
        if zone:
            ts = F.when(F.col(f"_local_{c}"), P.from_local(ts, zone)).otherwise(ts)
        stage2.append(ts.alias(f"_ts_{c}"))
    parsed_df = _stage(parts_df.select(*stage2, *meta, "_blank"), f"{spec.name}_parsed")
    typed, flags = [], []
    for name, dtype, rule in spec.columns:
        c = F.col(name)
        if rule == "pass":
            v = c
        elif rule == "text":
            v = P.empty_to_null(c)
        elif rule == "sentinel":
            v = P.sentinel_to_null(c)
        elif rule == "bool":
            v = P.parse_bool(c, lenient=lenient)
        elif rule in ("date", "timestamp"):
            ts = F.col(f"_ts_{name}")
            v = F.to_date(ts) if rule == "date" else ts
            bad = F.when(F.col(f"_missing_{name}"), F.lit(False)).otherwise(ts.isNull())
            flags.append(bad.alias(_flag(name)))
        elif rule in ("int", "zero_id"):
            v, bad = P.parse_int(c, zero_means_missing=rule == "zero_id")
            flags.append(bad.alias(_flag(name)))
        else:
            raise ValueError(f"unknown rule {rule}")
        typed.append(v.cast(dtype).alias(name))
    out = parsed_df.select(*typed, *flags, *raws, *meta, "_blank")
    bad_integer = F.lit(False)
    for c in ints:
        bad_integer = bad_integer | F.col(_flag(c))
    first_bad = F.coalesce(*[F.when(F.col(_flag(c)), F.lit(c)) for c in dates], F.lit(None).cast("string"))
    first_value = F.coalesce(
        *[F.when(F.col(_flag(c)), F.col(_raw(c))) for c in dates], F.lit(None).cast("string")
    )
    return _stage(
        out.withColumns({"bad_integer": bad_integer, "_invalid_field": first_bad, "_invalid_value": first_value}),
        f"{spec.name}_typed",
    )


def missing_schedule(spec: TableSpec) -> Column:
    cond = F.lit(False)
    for c in spec.schedule:
        cond = cond | F.col(c).isNull()
    return cond


def strict_kept(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-blank records with no invalid date and, for visits, a start and end."""
    return typed.where(~F.col("_blank") & F.col("_invalid_field").isNull() & ~missing_schedule(spec))


def clean(raw: DataFrame, spec: TableSpec, zone: str | None = None, day_first: bool = False) -> DataFrame:
    """Strictly cleaned export: typed columns, ``bad_integer`` and export metadata; options as in ``typed_export``."""
    return strict_kept(typed_export(raw, spec, zone=zone, day_first=day_first), spec).select(*spec.names, "bad_integer", *EXPORT_META)


def clean_caregivers(caregivers_csv: DataFrame) -> DataFrame:
    return clean(caregivers_csv, CAREGIVERS)


def clean_carelogs(carelogs_csv: DataFrame) -> DataFrame:
    return clean(carelogs_csv, CARELOGS)


def strict_rejects(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-blank records strict cleaning drops, with the first offending field and reason."""
    typed = typed_export(raw, spec)
    first_missing = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.header if c in spec.schedule],
        F.lit(None).cast("string"),
    )
    missing_value = F.coalesce(
        *[F.when(F.col(c).isNull(), F.col(_raw(c))) for c in spec.header if c in spec.schedule],
        F.lit(None).cast("string"),
    )
    invalid = F.col("_invalid_field").isNotNull()
    return typed.where(~F.col("_blank") & (invalid | missing_schedule(spec))).select(
        F.lit(spec.name).alias("table_name"),
        "source_file",
        "record_no",
        F.when(invalid, F.col("_invalid_field")).otherwise(first_missing).alias("field"),
        F.when(invalid, F.lit("invalid_date")).otherwise(F.lit("missing_schedule")).alias("reason"),
        F.when(invalid, F.col("_invalid_value")).otherwise(missing_value).alias("value"),
    )


def reject_invalid_rows(caregivers_csv: DataFrame, carelogs_csv: DataFrame) -> DataFrame:
    return strict_rejects(caregivers_csv, CAREGIVERS).unionByName(strict_rejects(carelogs_csv, CARELOGS))


def blank_records(raw: DataFrame, spec: TableSpec) -> DataFrame:
    return raw.where(is_blank_record(spec)).select(
        F.lit(spec.name).alias("table_name"), "source_file", "record_no"
    )


def csv_skip_blank_rows(caregivers_csv: DataFrame, carelogs_csv: DataFrame) -> DataFrame:
    """Export records whose fields are all empty or whitespace, which the reader skips."""
    return blank_records(caregivers_csv, CAREGIVERS).unionByName(blank_records(carelogs_csv, CARELOGS))


def missing_field_count(spec: TableSpec) -> Column:
    total = F.lit(0)
    for c in spec.header:
        total = total + F.col(c).isNull().cast("int")
    return total


def short_records(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Records missing trailing fields (NULL export fields), with how many and the first."""
    n = missing_field_count(spec)
    first = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.header])
    return raw.where(n > 0).select(
        F.lit(spec.name).alias("table_name"),
        "source_file",
        "record_no",
        n.cast("int").alias("missing_fields"),
        first.alias("first_missing"),
    )


def csv_malformed_rows(caregivers_csv: DataFrame, carelogs_csv: DataFrame) -> DataFrame:
    return short_records(caregivers_csv, CAREGIVERS).unionByName(short_records(carelogs_csv, CARELOGS))


def _unpivot_problems(df: DataFrame, items: list[tuple[str, Column, Column]], extra: list[str]) -> DataFrame:
    """One output row per (row, item) whose condition holds."""
    arr = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("column_name"), payload.alias("payload")))
            for name, cond, payload in items
        ]
    )
    return (
        df.select(*extra, F.explode(arr).alias("p"))
        .where(F.col("p").isNotNull())
        .select(*extra, F.col("p.column_name").alias("column_name"), F.col("p.payload").alias("payload"))
    )


def not_null_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned rows (duplicates included) with a NULL required column."""
    kept = strict_kept(typed_export(raw, spec), spec)
    items = [(c, F.col(c).isNull(), F.lit(None).cast("string")) for c in spec.required]
    return _unpivot_problems(
        kept.withColumn("table_name", F.lit(spec.name)), items, ["table_name", "source_file", "record_no"]
    ).drop("payload")


def check_not_null(caregivers_csv: DataFrame, carelogs_csv: DataFrame) -> DataFrame:
    return not_null_violations(caregivers_csv, CAREGIVERS).unionByName(
        not_null_violations(carelogs_csv, CARELOGS)
    )


def too_long(c: str, limit: int) -> Column:
    """Longer than ``limit`` characters after removing trailing spaces."""
    return F.coalesce(F.length(F.rtrim(F.col(c))) > limit, F.lit(False))


def domain_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Kept values the typed table cannot hold: over-long text and invalid integers."""
    kept = strict_kept(typed_export(raw, spec), spec)
    items = [
        (c, too_long(c, limit), F.struct(F.lit("too_long").alias("problem"), F.col(_raw(c)).alias("raw")))
        for c, limit in spec.text_limits.items()
    ]
    items += [
        (c, F.col(_flag(c)), F.struct(F.lit("not_integer").alias("problem"), F.col(_raw(c)).alias("raw")))
        for c in spec.columns_with("int", "zero_id")
    ]
    items.sort(key=lambda it: spec.header.index(it[0]))
    return _unpivot_problems(
        kept.withColumn("table_name", F.lit(spec.name)), items, ["table_name", "source_file", "record_no"]
    ).select(
        "table_name",
        "source_file",
        "record_no",
        "column_name",
        F.col("payload.problem").alias("problem"),
        F.col("payload.raw").alias("raw_value"),
    )


def check_domains(caregivers_csv: DataFrame, carelogs_csv: DataFrame) -> DataFrame:
    return domain_violations(caregivers_csv, CAREGIVERS).unionByName(
        domain_violations(carelogs_csv, CARELOGS)
    )


def first_per_key(cleaned: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The first record per key in order of exported_at, source_file, record_no."""
    return _one_per_key(cleaned, key, columns, F.min_by)


def last_per_key(cleaned: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last record per key in export order (see ``first_per_key``)."""
    return _one_per_key(cleaned, key, columns, F.max_by)


def _one_per_key(cleaned: DataFrame, key: str, columns: list[str], pick: Callable[[Column, Column], Column]) -> DataFrame:
    """The record that ``pick`` takes per key in export order.

    Records are dealt by key first. An aggregate alone would sort every scan
    task's whole records before the exchange, which spills, although few keys
    repeat within a task. The result stays dealt by key, so that a join with
    stored keys moves the records no further.
    """
    others = [c for c in columns if c != key]
    picked = (
        cleaned.select(*dict.fromkeys([*columns, *ORDER]))
        .repartition(key)
        .groupBy(key)
        .agg(pick(F.struct(*others), F.struct(*ORDER)).alias("r"))
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"r.{c}").alias(c) for c in columns])


def dedup_first_wins(carelogs_csv: DataFrame) -> DataFrame:
    """First cleaned visit per carelog_id in export order; later copies dropped."""
    cols = CARELOGS.names + ["source_file", "record_no"]
    return first_per_key(clean_carelogs(carelogs_csv), "carelog_id", cols + ["exported_at"]).select(*cols)


def insert_if_absent(carelogs_csv: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Deduplicated visits whose carelog_id is not stored yet."""
    first = dedup_first_wins(carelogs_csv)
    return first.join(carelogs.select("carelog_id"), "carelog_id", "left_anti").select(*CARELOGS.names)


def new_caregivers(caregivers_csv: DataFrame, caregivers: DataFrame) -> DataFrame:
    """First cleaned row per profile_id whose profile is not stored yet."""
    cols = CAREGIVERS.names + ["bad_integer", *EXPORT_META]
    first = first_per_key(clean_caregivers(caregivers_csv), "profile_id", cols)
    return first.join(caregivers.select("profile_id"), "profile_id", "left_anti")


def check_unique(caregivers_csv: DataFrame, caregivers: DataFrame) -> DataFrame:
    """caregiver_id values held by two or more of the stored and would-be-new profiles."""
    held = (
        new_caregivers(caregivers_csv, caregivers)
        .select("caregiver_id", "profile_id", F.lit(False).alias("stored"))
        .unionByName(caregivers.select("caregiver_id", "profile_id", F.lit(True).alias("stored")))
        .where(F.col("caregiver_id").isNotNull())
    )
    return (
        held.groupBy("caregiver_id")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.count_if("stored").alias("stored_holders"),
            F.array_sort(F.collect_list(F.when(~F.col("stored"), F.col("profile_id")))).alias(
                "new_profile_ids"
            ),
        )
        .where(F.col("holders") >= 2)
    )


def check_foreign_key(
    carelogs_csv: DataFrame, caregivers_csv: DataFrame, caregivers: DataFrame, carelogs: DataFrame
) -> DataFrame:
    """Visits that would be appended but name a caregiver neither stored nor being loaded."""
    known = caregivers.select("caregiver_id").unionByName(
        new_caregivers(caregivers_csv, caregivers).select("caregiver_id")
    )
    first = dedup_first_wins(carelogs_csv)
    candidates = first.join(carelogs.select("carelog_id"), "carelog_id", "left_anti")
    return candidates.join(known, "caregiver_id", "left_anti").select(
        "carelog_id", "caregiver_id", "agency_id", "source_file", "record_no"
    )


def _read(spark, folder: str, *names: str) -> list[DataFrame]:
    return [TB.read_table(spark, folder, n) for n in names]


@job
def clean_caregivers_job(spark, folder: str) -> DataFrame:
    return clean_caregivers(*_read(spark, folder, "caregivers_csv"))


@job
def clean_local_exports_job(spark, folder: str, zone: str = "America/New_York") -> DataFrame:
    """Cleaned visit exports of a system that writes local times, some of them with the day first."""
    return clean(*_read(spark, folder, "carelogs_csv"), CARELOGS, zone=zone, day_first=True)


@job
def clean_carelogs_job(spark, folder: str) -> DataFrame:
    return clean_carelogs(*_read(spark, folder, "carelogs_csv"))


@job
def reject_invalid_rows_job(spark, folder: str, output: str | None = None) -> DataFrame:
    """Write the records that strict cleaning drops as the rejects table at ``output``, in place of an earlier one.

    Without ``output``, the table is a new one below the checkpoint folder.
    """
    rejects = reject_invalid_rows(*_read(spark, folder, "caregivers_csv", "carelogs_csv"))
    table = output or f"{run_folder(spark, 'rejected_rows')}/rejects"
    TB.finish_replace(spark, table)
    TB.create_table_if_absent(spark, table, rejects.schema)
    TB.replace_rows(rejects, table)
    return TB.read_managed(spark, table, rejects.schema)


@job
def csv_skip_blank_rows_job(spark, folder: str) -> DataFrame:
    return csv_skip_blank_rows(*_read(spark, folder, "caregivers_csv", "carelogs_csv"))


@job
def csv_malformed_rows_job(spark, folder: str) -> DataFrame:
    return csv_malformed_rows(*_read(spark, folder, "caregivers_csv", "carelogs_csv"))


@job
def check_not_null_job(spark, folder: str) -> DataFrame:
    return check_not_null(*_read(spark, folder, "caregivers_csv", "carelogs_csv"))


@job
def check_domains_job(spark, folder: str) -> DataFrame:
    return check_domains(*_read(spark, folder, "caregivers_csv", "carelogs_csv"))


@job
def dedup_first_wins_job(spark, folder: str) -> DataFrame:
    return dedup_first_wins(*_read(spark, folder, "carelogs_csv"))


@job
def insert_if_absent_job(spark, folder: str) -> DataFrame:
    return insert_if_absent(*_read(spark, folder, "carelogs_csv", "carelogs"))


@job
def check_unique_job(spark, folder: str) -> DataFrame:
    return check_unique(*_read(spark, folder, "caregivers_csv", "caregivers"))


@job
def check_foreign_key_job(spark, folder: str) -> DataFrame:
    return check_foreign_key(*_read(spark, folder, "carelogs_csv", "caregivers_csv", "caregivers", "carelogs"))
