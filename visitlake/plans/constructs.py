"""Building-block queries: one per relational construct the reports are made of.

Each job applies a single construct (a projection chain, a predicate, a join
shape, an aggregate, a sort, a union or a scalar function) to the whole
stored tables, with the same semantics the reports rely on. They document
and test each construct in isolation; the reports compose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.functions import notes as N
from visitlake.operators.percentiles import exact_percentiles
from visitlake.session import job
from visitlake.sources.tables import read_table

# Visit status codes and their meaning.
STATUS_LABELS = {0: "cancelled", -1: "cancelled", 1: "scheduled", 2: "completed", 3: "in review"}


def _t(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "caregivers"), read_table(spark, folder, "carelogs")


# ----------------------------------------------------------------- projections


@job
def project_cte_job(spark, folder: str) -> DataFrame:
    """Chained named projections: duration first, then a band derived from it."""
    _, cl = _t(spark, folder)
    step1 = cl.where(M.is_valid()).select("carelog_id", M.us_to_minutes(M.actual_us()).alias("actual_minutes"))
    band = (
        F.when(F.col("actual_minutes") < 60, F.lit("under 1h"))
        .when(F.col("actual_minutes") <= 240, F.lit("1h to 4h"))
        .otherwise(F.lit("over 4h"))
    )
    return step1.select("carelog_id", "actual_minutes", band.alias("duration_band"))


@job
def filter_null_job(spark, folder: str) -> DataFrame:
    """Visits without a clock-in (missed)."""
    _, cl = _t(spark, folder)
    return cl.where(F.col(M.CLOCK_IN).isNull()).select("carelog_id", "caregiver_id", "start_datetime")


@job
def filter_compare_job(spark, folder: str) -> DataFrame:
    """Clocked visits that ran longer than scheduled (three-valued comparisons)."""
    _, cl = _t(spark, folder)
    return cl.where(
        (F.col(M.CLOCK_IN) < F.col(M.CLOCK_OUT)) & (M.actual_us() > M.scheduled_us())
    ).select("carelog_id", "caregiver_id")


@job
def filter_in_job(spark, folder: str) -> DataFrame:
    """Cancelled visits: status in (0, -1); NULL status does not match."""
    _, cl = _t(spark, folder)
    return cl.where(F.col("status").isin(0, -1)).select("carelog_id", "status")


@job
def filter_between_job(spark, folder: str) -> DataFrame:
    """Visits scheduled to start in the morning hours, 6 to 11 inclusive."""
    _, cl = _t(spark, folder)
    return cl.where(F.hour("start_datetime").between(6, 11)).select("carelog_id", "start_datetime")


@job
def filter_like_job(spark, folder: str) -> DataFrame:
    """Notes with one of the fixed doubled-word patterns (case-sensitive substring)."""
    _, cl = _t(spark, folder)
    return cl.where(N.has_fixed_repetition()).select("carelog_id", "documentation")


@job
def case_searched_job(spark, folder: str) -> DataFrame:
    """First matching branch: clock-data class per visit."""
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", M.clock_class().alias("clock_class"))


@job
def case_simple_job(spark, folder: str) -> DataFrame:
    """Status code mapped to a label; unknown and NULL codes get no label."""
    _, cl = _t(spark, folder)
    label = F.lit(None).cast("string")
    for code, name in reversed(list(STATUS_LABELS.items())):
        label = F.when(F.col("status") == code, F.lit(name)).otherwise(label)
    return cl.groupBy("status", label.alias("status_label")).agg(F.count(F.lit(1)).alias("visits"))


# ----------------------------------------------------------------------- joins


@job
def join_inner_job(spark, folder: str) -> DataFrame:
    """Visits with their caregiver's name and agency; visits without a caregiver drop out."""
    cg, cl = _t(spark, folder)
    return cl.select("carelog_id", "caregiver_id").join(
        cg.select("caregiver_id", M.full_name().alias("caregiver_name"), "agency_id"), "caregiver_id"
    )


@job
def join_left_job(spark, folder: str) -> DataFrame:
    """Every caregiver agency with its visit count, 0 when its caregivers have none."""
    cg, cl = _t(spark, folder)
    per_cg = cl.groupBy("caregiver_id").agg(F.count(F.lit(1)).alias("n"))
    agencies = cg.groupBy("agency_id").agg(F.count(F.lit(1)).alias("caregivers"))
    visits = cg.select("caregiver_id", "agency_id").join(per_cg, "caregiver_id").groupBy("agency_id").agg(
        F.sum("n").alias("visits")
    )
    return agencies.join(visits, "agency_id", "left").select(
        "agency_id", "caregivers", F.coalesce("visits", F.lit(0)).cast("long").alias("visits")
    )


@job
def join_cross_stats_job(spark, folder: str) -> DataFrame:
    """Valid visits with the global mean duration attached as a one-row statistic."""
    _, cl = _t(spark, folder)
    valid = cl.where(M.is_valid()).select("carelog_id", M.actual_us().alias("us"))
    mean = valid.agg(M.exact_sum("us").alias("s"), F.count(F.lit(1)).alias("n"))
    s = mean.select("s").scalar()
    n = mean.select("n").scalar()
    return valid.select(
        "carelog_id",
        M.us_to_minutes_2("us").alias("actual_duration_minutes"),
        M.round_ratio(s, n * F.lit(M.US_PER_MINUTE)).alias("system_avg_duration"),
    )


@job
def scalar_subquery_job(spark, folder: str) -> DataFrame:
    """Share of each status among all visits, with the total as an uncorrelated subquery."""
    _, cl = _t(spark, folder)
    total = cl.agg(F.count(F.lit(1))).scalar()
    return cl.groupBy("status").agg(F.count(F.lit(1)).alias("visits")).select(
        "status", "visits", M.percent("visits", total).alias("percentage_of_total_visits")
    )


# ------------------------------------------------------------------ aggregates


@job
def agg_group_count_job(spark, folder: str) -> DataFrame:
    """Visits per visit agency and status; NULL status forms its own group."""
    _, cl = _t(spark, folder)
    return cl.groupBy("agency_id", "status").agg(F.count(F.lit(1)).alias("visits"))


@job
def agg_count_if_job(spark, folder: str) -> DataFrame:
    """Per caregiver: clocked and missed visits, 0 when none match."""
    _, cl = _t(spark, folder)
    return cl.groupBy("caregiver_id").agg(
        F.count_if(M.is_clocked()).alias("clocked"), F.count_if(M.is_missed()).alias("missed")
    )


@job
def agg_sum_if_job(spark, folder: str) -> DataFrame:
    """Per caregiver: clocked hours, unclocked visits adding 0."""
    _, cl = _t(spark, folder)
    return cl.groupBy("caregiver_id").agg(M.exact_sum(M.worked_us()).alias("us")).select(
        "caregiver_id", M.us_to_hours_2("us").alias("hours")
    )


@job
def agg_avg_job(spark, folder: str) -> DataFrame:
    """Per caregiver: mean note length with NULL as 0, and mean over valid durations only."""
    _, cl = _t(spark, folder)
    return cl.groupBy("caregiver_id").agg(
        F.sum(N.note_length().cast("long")).alias("len_sum"),
        F.count(F.lit(1)).alias("n"),
        M.exact_sum(F.when(M.is_valid(), M.actual_us())).alias("valid_us"),
        F.count_if(M.is_valid()).alias("valid"),
    ).select(
        "caregiver_id",
        M.round_ratio("len_sum", "n").alias("avg_note_length"),
        M.round_ratio("valid_us", F.col("valid") * F.lit(M.US_PER_MINUTE)).alias("avg_valid_minutes"),
    )


@job
def agg_max_job(spark, folder: str) -> DataFrame:
    """Per caregiver: latest clock-out."""
    _, cl = _t(spark, folder)
    return cl.groupBy("caregiver_id").agg(F.max(M.CLOCK_OUT).alias("last_clock_out"))


@job
def agg_count_distinct_job(spark, folder: str) -> DataFrame:
    """Per visit agency: exact number of distinct caregivers."""
    _, cl = _t(spark, folder)
    return cl.groupBy("agency_id").agg(F.count_distinct("caregiver_id").alias("caregivers"))


@job
def agg_percentile_cont_job(spark, folder: str) -> DataFrame:
    """Exact interpolated 10th, 50th and 90th percentiles of valid durations (minutes)."""
    _, cl = _t(spark, folder)
    stats = exact_percentiles(cl.where(M.is_valid()).select(M.actual_us().alias("us")), "us", [0.1, 0.5, 0.9])
    p = [None if v is None else v / M.US_PER_MINUTE for v in stats["percentiles"]]
    return spark.createDataFrame([(stats["n"], *p)], "valid_visits bigint, p10 double, p50 double, p90 double")


@job
def agg_global_job(spark, folder: str) -> DataFrame:
    """One row of totals over all visits, also for an empty table."""
    _, cl = _t(spark, folder)
    return cl.agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(M.is_clocked()).alias("clocked"),
        F.count_distinct("caregiver_id").alias("caregivers"),
    )


@job
def agg_having_job(spark, folder: str) -> DataFrame:
    """Caregivers with at least one cancelled visit (a filter on an aggregate)."""
    _, cl = _t(spark, folder)
    return (
        cl.groupBy("caregiver_id")
        .agg(F.count_if(M.is_cancelled()).alias("cancellations"))
        .where(F.col("cancellations") > 0)
    )


@job
def agg_group_by_expr_job(spark, folder: str) -> DataFrame:
    """Visits per Monday-starting week of the scheduled start."""
    _, cl = _t(spark, folder)
    return cl.groupBy(M.week_start().alias("week_start")).agg(F.count(F.lit(1)).alias("visits"))


@job
def agg_two_level_job(spark, folder: str) -> DataFrame:
    """Per caregiver: weeks with visits and the largest weekly visit count (an aggregate of an aggregate)."""
    _, cl = _t(spark, folder)
    weekly = cl.groupBy("caregiver_id", M.week_start().alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return weekly.groupBy("caregiver_id").agg(
        F.count(F.lit(1)).alias("weeks"), F.max("n").alias("max_weekly_visits")
    )


@job
def sort_multi_key_job(spark, folder: str) -> DataFrame:
    """Caregivers by visit count descending, then caregiver_id ascending."""
    _, cl = _t(spark, folder)
    return cl.groupBy("caregiver_id").agg(F.count(F.lit(1)).alias("visits")).orderBy(
        F.desc("visits"), "caregiver_id"
    )


@job
def union_all_job(spark, folder: str) -> DataFrame:
    """Clock-in and clock-out events of all visits as one bag of rows."""
    _, cl = _t(spark, folder)
    ins = cl.where(F.col(M.CLOCK_IN).isNotNull()).select(
        "carelog_id", F.lit("clock_in").alias("event"), F.col(M.CLOCK_IN).alias("at")
    )
    outs = cl.where(F.col(M.CLOCK_OUT).isNotNull()).select(
        "carelog_id", F.lit("clock_out").alias("event"), F.col(M.CLOCK_OUT).alias("at")
    )
    return ins.unionByName(outs)


# ------------------------------------------------------------- scalar functions


@job
def fn_concat_job(spark, folder: str) -> DataFrame:
    """Full name, NULL when either part is NULL."""
    cg, _ = _t(spark, folder)
    return cg.select("caregiver_id", M.full_name().alias("caregiver_name"))


@job
def fn_length_job(spark, folder: str) -> DataFrame:
    """Note length in characters (code points)."""
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", F.length("documentation").alias("note_length"))


@job
def fn_trim_job(spark, folder: str) -> DataFrame:
    """Note length after removing spaces (only U+0020) at both ends."""
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", N.trimmed_length().alias("trimmed_length"))


@job
def fn_elapsed_job(spark, folder: str) -> DataFrame:
    """Signed fractional minutes and hours from clock-in to clock-out."""
    _, cl = _t(spark, folder)
    us = M.actual_us()
    return cl.select("carelog_id", M.us_to_minutes(us).alias("minutes"), M.us_to_hours(us).alias("hours"))


@job
def fn_interval_add_job(spark, folder: str) -> DataFrame:
    """Scheduled start plus 30 minutes, the lateness threshold."""
    _, cl = _t(spark, folder)
    return cl.select(
        "carelog_id", (F.col("start_datetime") + F.make_dt_interval(mins=F.lit(30))).alias("late_after")
    )


@job
def fn_week_start_job(spark, folder: str) -> DataFrame:
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", M.week_start().alias("week_start"))


@job
def fn_day_of_week_job(spark, folder: str) -> DataFrame:
    """Day of week of the scheduled start, Sunday 0 to Saturday 6."""
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", (F.dayofweek(F.to_date("start_datetime")) - 1).alias("day_of_week"))


@job
def fn_hour_job(spark, folder: str) -> DataFrame:
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", F.hour("start_datetime").alias("hour"))


@job
def fn_round_job(spark, folder: str) -> DataFrame:
    """Actual minutes rounded to two places, halves away from zero, computed exactly."""
    _, cl = _t(spark, folder)
    return cl.select("carelog_id", M.us_to_minutes_2(M.actual_us()).alias("actual_minutes"))


@job
def fn_arithmetic_job(spark, folder: str) -> DataFrame:
    """Per caregiver: 100 * completed / total and the issue sum, without integer division."""
    _, cl = _t(spark, folder)
    per = cl.groupBy("caregiver_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(M.is_clocked()).alias("completed"),
        F.count_if(M.is_missed()).alias("missed"),
        F.count_if(M.is_late()).alias("late"),
        F.count_if(M.is_cancelled()).alias("cancelled"),
    )
    return per.select(
        "caregiver_id",
        (F.col("missed") + F.col("late") + F.col("cancelled")).alias("issues"),
        M.percent("completed", "total").alias("completion_rate_percent"),
    )
