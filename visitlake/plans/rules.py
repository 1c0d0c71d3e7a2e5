"""Per-rule profiles of export cleaning: what each text-to-type rule does to the data.

Each job applies one cleaning rule to every export column it governs and
summarises the outcome, so operators can see how often a rule fires (and on
which raw shapes) before a load. Summaries are grouped on bounded keys
(column, outcome, text shape), never on unbounded raw values, except for
the boolean and integer rules whose raw domains are small code lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions import parsing as P
from visitlake.plans.cleaning import missing_schedule, typed_export
from visitlake.schema import CAREGIVERS, CARELOGS, TableSpec
from visitlake.session import job
from visitlake.sources.tables import read_table


def _exports(spark, folder: str) -> list[tuple[TableSpec, DataFrame]]:
    return [
        (CAREGIVERS, read_table(spark, folder, "caregivers_csv")),
        (CARELOGS, read_table(spark, folder, "carelogs_csv")),
    ]


def shape(c: Column) -> Column:
    """Text with every digit replaced by 9: the format of a value, not its content."""
    return F.regexp_replace(c, "[0-9]", "9")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_columns(exports, rule: str, counts: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row for each export column under ``rule`` with its record count and ``counts``, in one scan of the export."""
    parts = []
    for spec, raw in exports:
        columns = spec.columns_with(rule)
        if columns:
            found = [F.struct(F.count(F.lit(1)).alias("records"), *(F.count_if(test(F.col(c))).alias(n) for n, test in counts.items())).alias(c) for c in columns]
            rows = [F.struct(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"), *(F.col(c)[n].alias(n) for n in ("records", *counts))) for c in columns]
            parts.append(raw.agg(*found).select(F.inline(F.array(*rows))))
    return _stack(parts)


def by_column(df: DataFrame, columns: list[str], **fields: Callable[[str], Column]) -> DataFrame:
    """A row for each record and column with the column's name and the given fields, in one scan."""
    rows = [F.struct(F.lit(c).alias("column_name"), *(field(c).alias(n) for n, field in fields.items())) for c in columns]
    return df.select(F.inline(F.array(*rows)))


def empty_to_null_profile(exports) -> DataFrame:
    """Optional text columns after cleaning: rows, those turned NULL, and ' ' / 'None' kept as text."""
    counts = {
        "emptied": lambda c: c.isNotNull() & P.empty_to_null(c).isNull(),
        "kept_space": lambda c: P.empty_to_null(c) == " ",
        "kept_none": lambda c: P.empty_to_null(c) == "None",
    }
    return count_columns(exports, "text", counts)


def sentinel_to_null_profile(exports) -> DataFrame:
    """location_name: rows whose '' or exact 'None' becomes NULL."""
    counts = {"empty": lambda c: c == "", "none": lambda c: c == "None", "kept": lambda c: P.sentinel_to_null(c).isNotNull()}
    return count_columns(exports, "sentinel", counts)


def _value_profile(exports, rule: str, value: Column, invalid: Column) -> DataFrame:
    parts = [
        by_column(raw, spec.columns_with(rule), raw_value=F.col)
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(spec.name).alias("table_name"), "column_name", "raw_value", value.alias("value"), invalid.alias("invalid"), "records")
        for spec, raw in exports
        if spec.columns_with(rule)
    ]
    return _stack(parts)


def boolean_profile(exports) -> DataFrame:
    """Boolean columns: each raw value, its strict reading and how often it occurs."""
    return _value_profile(exports, "bool", P.parse_bool(F.col("raw_value")).cast("string"), F.lit(False))


def integer_profile(exports, rule: str = "int") -> DataFrame:
    """Integer columns: each raw value, the leading integer read from it and the invalid flag."""
    value, invalid = P.parse_int(F.col("raw_value"), zero_means_missing=rule == "zero_id")
    return _value_profile(exports, rule, value.cast("string"), invalid)


def instant_profile(exports, rules: tuple[str, ...]) -> DataFrame:
    """Date and timestamp columns by text shape: missing, valid and invalid records,
    records whose offset moves the UTC date, and records whose fraction is cut to milliseconds."""
    raw_text, value = F.col("raw_text"), F.col("value")
    local_date = F.try_to_date(F.substring(raw_text, 1, 10), "yyyy-MM-dd")
    parts = []
    for spec, raw in exports:
        columns = spec.columns_with(*rules)
        if columns:
            values = by_column(
                typed_export(raw, spec),
                columns,
                raw_text=lambda c: F.col(f"_raw_{c}"),
                value=lambda c: F.col(c).cast("timestamp_ntz"),
                bad=lambda c: F.col(f"_bad_{c}"),
            )
            profile = values.groupBy("column_name", shape(raw_text).alias("shape")).agg(
                F.count(F.lit(1)).alias("records"),
                F.count_if(value.isNull() & ~F.col("bad")).alias("missing"),
                F.count_if(value.isNotNull()).alias("valid"),
                F.count_if("bad").alias("invalid"),
                F.count_if(value.isNotNull() & (F.to_date(value) != local_date)).alias("date_shifted"),
                F.count_if(value.isNotNull() & raw_text.rlike(r"\.\d{4,}")).alias("fraction_cut"),
            )
            parts.append(profile.select(F.lit(spec.name).alias("table_name"), "*"))
    return _stack(parts)


def required_fields(carelogs_csv: DataFrame) -> DataFrame:
    """Visit records dropped because the scheduled start or end is missing after cleaning."""
    typed = typed_export(carelogs_csv, CARELOGS)
    return typed.where(~F.col("_blank") & F.col("_invalid_field").isNull() & missing_schedule(CARELOGS)).select(
        "source_file",
        "record_no",
        F.col("_raw_start_datetime").alias("start_datetime"),
        F.col("_raw_end_datetime").alias("end_datetime"),
    )


@job
def clean_empty_to_null_job(spark, folder: str) -> DataFrame:
    return empty_to_null_profile(_exports(spark, folder))


@job
def clean_sentinel_to_null_job(spark, folder: str) -> DataFrame:
    return sentinel_to_null_profile(_exports(spark, folder))


@job
def clean_boolean_job(spark, folder: str) -> DataFrame:
    return boolean_profile(_exports(spark, folder))


@job
def clean_integer_job(spark, folder: str) -> DataFrame:
    return integer_profile(_exports(spark, folder))


@job
def clean_zero_id_job(spark, folder: str) -> DataFrame:
    return integer_profile(_exports(spark, folder), "zero_id")


@job
def clean_timestamp_job(spark, folder: str) -> DataFrame:
    return instant_profile(_exports(spark, folder), ("date", "timestamp"))


@job
def clean_utc_date_job(spark, folder: str) -> DataFrame:
    return instant_profile(_exports(spark, folder), ("date",))


@job
def clean_utc_timestamp_job(spark, folder: str) -> DataFrame:
    return instant_profile(_exports(spark, folder), ("timestamp",))


@job
def require_fields_job(spark, folder: str) -> DataFrame:
    return required_fields(read_table(spark, folder, "carelogs_csv"))


@job
def table_scan_job(spark, folder: str) -> DataFrame:
    """The stored visit table as the reports read it."""
    return read_table(spark, folder, "carelogs")
