"""Operational analytics over the stored caregivers and visits.

Shared measures come from ``visitlake.functions.measures``. As in the
reports, visits are reduced by partial aggregation (per caregiver, per
caregiver and week, per caregiver and bucket) before they are joined to the
caregiver table, so joins move aggregates rather than raw visits and a hot
caregiver key is collapsed inside each map task. Visit-level joins that
cannot be avoided (``visit_facts``) rely on adaptive execution's skew-join
splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.functions import notes as N
from visitlake.functions.pyhelpers import strip_marks
from visitlake.plans.cleaning import clean_caregivers, first_per_key
from visitlake.plans.reports import caregiver_week_hours
from visitlake.schema import CAREGIVERS, EXPORT_META
from visitlake.session import job
from visitlake.sources.tables import read_table

HOUR = M.US_PER_HOUR


def _stored(spark, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "caregivers"), read_table(spark, folder, "carelogs")


# ------------------------------------------------------------------ visit level


def visit_facts(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """One enriched row per visit with the measures every report shares."""
    cg = caregivers.select("caregiver_id", F.col("agency_id").alias("caregiver_agency_id"))
    us = M.actual_us()
    return carelogs.join(cg, "caregiver_id").select(
        "carelog_id",
        "caregiver_id",
        "caregiver_agency_id",
        M.clock_class().alias("clock_class"),
        M.us_to_minutes(us).alias("actual_minutes"),
        M.us_to_minutes(M.scheduled_us()).alias("scheduled_minutes"),
        M.is_missed().alias("missed"),
        M.is_late().alias("late"),
        M.is_cancelled().alias("cancelled"),
        M.week_start().alias("week_start"),
        M.day_name().alias("day_name"),
        F.hour("start_datetime").alias("start_hour"),
        N.is_documented().alias("documented"),
    )


def forgot_clock_out(carelogs: DataFrame, min_hours: int = 16, margin_hours: int = 4) -> DataFrame:
    """Visits whose clocked time exceeds ``min_hours`` and the schedule by ``margin_hours``."""
    a, s = M.actual_us(), M.scheduled_us()
    return carelogs.where(
        M.is_clocked() & (a > F.lit(min_hours * HOUR)) & (a > s + F.lit(margin_hours * HOUR))
    ).select(
        "carelog_id",
        "caregiver_id",
        "agency_id",
        "start_datetime",
        M.us_to_hours_2(a).alias("actual_hours"),
        M.us_to_hours_2(s).alias("scheduled_hours"),
        M.us_to_hours_2(a - s).alias("excess_hours"),
    )


def char_count_mismatch(carelogs: DataFrame) -> DataFrame:
    """Visits whose stored note character count differs from the note's length."""
    expected = N.note_length()
    return carelogs.where(
        F.col("general_comment_char_count").isNotNull() & (F.col("general_comment_char_count") != expected)
    ).select(
        "carelog_id",
        "agency_id",
        "general_comment_char_count",
        expected.alias("actual_length"),
        (F.col("general_comment_char_count") - expected).alias("difference"),
    )


def split_parent_integrity(carelogs: DataFrame) -> DataFrame:
    """Split visits whose parent reference is dangling, self-referencing or inconsistent.

    Only visits that carry a parent_id take part in the existence join, so
    the NULL parent_id of ordinary visits never forms a hot join key.
    """
    with_parent = carelogs.where(F.col("parent_id").isNotNull())
    ids = carelogs.select(F.col("carelog_id").alias("parent_id")).distinct().withColumn("_exists", F.lit(True))
    checked = with_parent.join(ids, "parent_id", "left").unionByName(
        carelogs.where(F.col("parent_id").isNull()).withColumn("_exists", F.lit(None).cast("boolean"))
    )
    problem = (
        F.when(F.col("parent_id") == F.col("carelog_id"), F.lit("self_parent"))
        .when(F.col("parent_id").isNotNull() & F.col("_exists").isNull(), F.lit("dangling_parent"))
        .when(F.col("parent_id").isNotNull() & ~F.coalesce(F.col("split"), F.lit(False)), F.lit("parent_without_split"))
        .when(F.coalesce(F.col("split"), F.lit(False)) & F.col("parent_id").isNull(), F.lit("split_without_parent"))
    )
    return (
        checked.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("carelog_id", "parent_id", "split", "problem")
    )


def late_arrival_histogram(carelogs: DataFrame) -> DataFrame:
    """Clock-in delay against the scheduled start per agency, in fixed buckets."""
    d = M.elapsed_us("start_datetime", M.CLOCK_IN)
    mins = M.US_PER_MINUTE
    bucket = (
        F.when(d < F.lit(-15 * mins), F.lit("early >15"))
        .when(d < F.lit(0), F.lit("early 0-15"))
        .when(d < F.lit(5 * mins), F.lit("on time 0-5"))
        .when(d <= F.lit(30 * mins), F.lit("late 5-30"))
        .when(d <= F.lit(60 * mins), F.lit("late 30-60"))
        .when(d <= F.lit(120 * mins), F.lit("late 60-120"))
        .otherwise(F.lit("late >120"))
    )
    counts = (
        carelogs.where(F.col(M.CLOCK_IN).isNotNull())
        .groupBy("agency_id", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    total = F.sum("visits").over(Window.partitionBy("agency_id"))
    return counts.select("agency_id", "bucket", "visits", M.percent("visits", total).alias("share_percent"))


def clock_method_mix(carelogs: DataFrame) -> DataFrame:
    """Visits per agency and pair of clock-in / clock-out methods."""
    counts = carelogs.groupBy("agency_id", "clock_in_method", "clock_out_method").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(M.is_late()).alias("late_visits")
    )
    total = F.sum("visits").over(Window.partitionBy("agency_id"))
    return counts.select(
        "agency_id",
        "clock_in_method",
        "clock_out_method",
        "visits",
        M.percent("visits", total).alias("share_percent"),
        "late_visits",
    )


def agency_data_quality(carelogs: DataFrame) -> DataFrame:
    """The five note quality rules counted per visit agency."""
    rules = N.quality_rules()
    counts = carelogs.groupBy("agency_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(pred).alias(f"r{i}") for i, (_, pred) in enumerate(rules)],
    )
    stacked = counts.select(
        "agency_id",
        "total",
        F.explode(
            F.array(
                *[F.struct(F.lit(label).alias("label"), F.col(f"r{i}").alias("n")) for i, (label, _) in enumerate(rules)]
            )
        ).alias("r"),
    )
    return stacked.select(
        "agency_id",
        F.col("r.label").alias("data_quality_issue"),
        F.col("r.n").alias("occurrences"),
        M.percent(F.col("r.n"), "total").alias("percentage_of_agency_visits"),
    )


def duplicate_visit_candidates(carelogs: DataFrame) -> DataFrame:
    """Distinct visit ids sharing caregiver, scheduled start and scheduled end."""
    keys = ["caregiver_id", "start_datetime", "end_datetime"]
    counted = carelogs.groupBy(*keys).agg(F.count_distinct("carelog_id").alias("ids")).where(F.col("ids") >= 2)
    return (
        carelogs.join(counted.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("carelog_id")).alias("carelog_ids"),
            F.coalesce(F.max(F.coalesce("split", F.lit(False))), F.lit(False)).alias("any_split"),
        )
    )


def approx_distinct_caregivers(carelogs: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Approximate distinct caregivers per visit agency and month (HyperLogLog++).

    Estimates under ``exact_below`` are replaced by exact counts, taken from
    a distinct (agency, month, caregiver) aggregation restricted to those
    small groups, so small groups are exact and large ones cost a sketch.
    """
    month = M.month_start().alias("month")
    approx = carelogs.groupBy("agency_id", month).agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("caregiver_id", rsd).alias("approx"),
    )
    small = approx.where(F.col("approx") < exact_below).select("agency_id", "month")
    exact = (
        carelogs.select("agency_id", month, "caregiver_id")
        .join(small, ["agency_id", "month"], "left_semi")
        .where(F.col("caregiver_id").isNotNull())
        .distinct()
        .groupBy("agency_id", "month")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return approx.join(exact, ["agency_id", "month"], "left").select(
        "agency_id",
        "month",
        "visits",
        F.when(F.col("approx") < exact_below, F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("approx"))
        .cast("double")
        .alias("approx_caregivers"),
    )


def approx_duration_percentiles(carelogs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10, p50, p90 of valid durations per visit agency (bounded-memory sketch)."""
    valid = carelogs.where(M.is_valid()).select("agency_id", M.actual_us().alias("us"))
    q = F.percentile_approx("us", [0.1, 0.5, 0.9], accuracy)
    return (
        valid.groupBy("agency_id")
        .agg(F.count(F.lit(1)).alias("valid_visits"), q.alias("q"))
        .select(
            "agency_id",
            "valid_visits",
            M.us_to_minutes(F.col("q")[0]).alias("p10"),
            M.us_to_minutes(F.col("q")[1]).alias("p50"),
            M.us_to_minutes(F.col("q")[2]).alias("p90"),
        )
    )


def audit_sample_visits(carelogs: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Reproducible stratified sample: each visit with probability ``fraction``,
    and at least one visit per agency.

    The draw is a hash of the seed and carelog_id, so it does not depend on
    partitioning or on task retries. An agency with no drawn visit
    contributes its visit with the smallest draw.
    """
    u = (F.xxhash64(F.lit(seed), F.col("carelog_id")).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(
        float(1 << 53)
    )
    drawn = carelogs.select(
        "carelog_id", "agency_id", "caregiver_id", "start_datetime", "documentation", u.alias("_u")
    )
    per_agency = drawn.groupBy("agency_id").agg(
        F.count_if(F.col("_u") < fraction).alias("_chosen"),
        F.min_by("carelog_id", "_u").alias("_fallback"),
    )
    return (
        drawn.join(per_agency, "agency_id")
        .where((F.col("_u") < fraction) | ((F.col("_chosen") == 0) & (F.col("carelog_id") == F.col("_fallback"))))
        .select("carelog_id", "agency_id", "caregiver_id", "start_datetime", "documentation")
    )


def documentation_normalize(carelogs: DataFrame, *keep: str) -> DataFrame:
    """Notes as plain text: markup tags dropped, '&amp;' decoded, whitespace collapsed.

    ``keep`` names further columns to carry along.
    """
    t = F.regexp_replace(F.col("documentation"), r"<[\p{L}/][^>]*>", " ")
    t = F.regexp_replace(t, "&amp;", "&")
    t = F.regexp_replace(t, r"[\s\u00A0]+", " ")
    t = F.regexp_replace(t, r"^ +| +$", "")
    return carelogs.where(F.col("documentation").isNotNull()).select(
        "carelog_id", t.alias("clean_text"), F.length(t).alias("clean_length"), *keep
    )


def documentation_repeated_words(carelogs: DataFrame) -> DataFrame:
    """Notes with an immediately repeated word (case-insensitive), over the whole note."""
    words = F.filter(F.split(F.lower(F.col("documentation")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # 1-based positions i >= 2 whose word equals the word before it.
    repeated_at = F.filter(
        F.sequence(F.lit(2), F.greatest(F.size("w"), F.lit(2))),
        lambda i: F.try_element_at(F.col("w"), i) == F.try_element_at(F.col("w"), i - 1),
    )
    return (
        carelogs.where(F.col("documentation").isNotNull())
        .select("carelog_id", "documentation", words.alias("w"))
        .select("carelog_id", "documentation", "w", repeated_at.alias("idx"))
        .where(F.size("idx") > 0)
        .select(
            "carelog_id",
            F.size("idx").cast("int").alias("repeats"),
            F.element_at(F.col("w"), F.element_at(F.col("idx"), 1)).alias("first_repeated"),
            N.has_fixed_repetition().alias("fixed_pattern"),
        )
    )


def hourly_staffing_coverage(carelogs: DataFrame) -> DataFrame:
    """Caregivers, visits and clocked minutes per visit agency and clock hour.

    Each valid visit is expanded into the hour slots its clocked interval
    intersects (bounded by the visit's own length), then aggregated.
    """
    first = F.date_trunc("hour", F.col(M.CLOCK_IN)).cast("timestamp_ntz")
    last = F.date_trunc("hour", F.col(M.CLOCK_OUT) - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    slots = carelogs.where(M.is_valid()).select(
        "agency_id",
        "caregiver_id",
        M.CLOCK_IN,
        M.CLOCK_OUT,
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    slot_end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    overlap = M.elapsed_us(F.greatest(F.col(M.CLOCK_IN), F.col("hour_start")), F.least(F.col(M.CLOCK_OUT), slot_end))
    return slots.groupBy("agency_id", "hour_start").agg(
        F.count_distinct("caregiver_id").alias("caregivers"),
        F.count(F.lit(1)).alias("visits"),
        M.us_to_minutes(M.exact_sum(overlap)).alias("clocked_minutes"),
    )


# ------------------------------------------------------------- caregiver level


def _per_caregiver(carelogs: DataFrame) -> DataFrame:
    return carelogs.groupBy("caregiver_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(M.is_clocked()).alias("completed"),
        F.count_if(M.is_missed()).alias("missed"),
        F.count_if(M.is_late()).alias("late"),
        F.count_if(M.is_cancelled()).alias("cancelled"),
        F.count_if(M.is_valid()).alias("valid"),
        M.exact_sum(F.when(M.is_valid(), M.actual_us())).alias("valid_us"),
        M.exact_sum(M.worked_us()).alias("worked_us"),
        F.count_if(N.is_documented()).alias("documented"),
        F.sum(N.note_length().cast("long")).alias("length_sum"),
    )


def caregiver_weekly_hours(carelogs: DataFrame, weekly_hours: int = 40) -> DataFrame:
    """Clocked hours per caregiver and Monday-starting week, with overtime above ``weekly_hours``."""
    limit = weekly_hours * HOUR
    return caregiver_week_hours(carelogs).select(
        "caregiver_id",
        "week_start",
        "visits",
        "clocked_visits",
        M.us_to_hours("week_us").alias("hours"),
        F.when(F.col("week_us") > F.lit(limit), M.us_to_hours(F.col("week_us") - F.lit(limit)))
        .otherwise(F.lit(0.0))
        .alias("overtime_hours"),
    )


def agency_weekly_hours(caregivers: DataFrame, carelogs: DataFrame, weekly_hours: int = 40) -> DataFrame:
    """Weekly visits, caregivers and clocked hours per caregiver agency."""
    cw = caregiver_week_hours(carelogs).join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id")
    return (
        cw.groupBy("agency_id", "week_start")
        .agg(
            F.sum("visits").alias("visits"),
            F.count_distinct("caregiver_id").alias("caregivers"),
            M.exact_sum("week_us").alias("us"),
            F.count_if(F.col("week_us") > F.lit(weekly_hours * HOUR)).alias("caregivers_over_40"),
        )
        .select(
            "agency_id",
            "week_start",
            "visits",
            "caregivers",
            M.us_to_hours("us").alias("hours"),
            (M.us_to_hours("us") / F.col("caregivers")).alias("hours_per_caregiver"),
            "caregivers_over_40",
        )
    )


def franchisor_rollup(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Visits, caregivers, hours, missed and cancelled per franchisor and agency, plus
    one all-agencies row per franchisor (``agency_id`` NULL)."""
    per_cg = _per_caregiver(carelogs).join(
        caregivers.select("caregiver_id", "franchisor_id", "agency_id"), "caregiver_id"
    )
    rolled = per_cg.rollup("franchisor_id", "agency_id").agg(
        F.grouping_id().alias("_g"),
        F.sum("visits").alias("visits"),
        F.count_distinct("caregiver_id").alias("caregivers"),
        M.exact_sum("worked_us").alias("us"),
        F.sum("missed").alias("missed"),
        F.sum("cancelled").alias("cancelled"),
    )
    return rolled.where(F.col("_g") < 3).select(
        "franchisor_id",
        "agency_id",
        "visits",
        "caregivers",
        M.us_to_hours_2("us").alias("hours"),
        "missed",
        "cancelled",
    )


def caregiver_scorecard(caregivers: DataFrame, carelogs: DataFrame, weekly_hours: int = 40) -> DataFrame:
    """One row per caregiver with visits combining the per-caregiver report figures.

    Every figure is additive over caregiver-weeks, so visits are aggregated
    once per (caregiver, week) and the weekly rows are rolled up per
    caregiver: one scan of the visits feeds all five report measures.
    """
    limit = weekly_hours * HOUR
    weekly = carelogs.groupBy("caregiver_id", M.week_start().alias("week_start")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(M.is_clocked()).alias("completed"),
        F.count_if(M.is_missed()).alias("missed"),
        F.count_if(M.is_late()).alias("late"),
        F.count_if(M.is_cancelled()).alias("cancelled"),
        F.count_if(M.is_valid()).alias("valid"),
        M.exact_sum(F.when(M.is_valid(), M.actual_us())).alias("valid_us"),
        M.exact_sum(M.worked_us()).alias("week_us"),
        F.count_if(N.is_documented()).alias("documented"),
        F.sum(N.note_length().cast("long")).alias("length_sum"),
    )
    over = F.col("week_us") > F.lit(limit)
    additive = ["visits", "completed", "missed", "late", "cancelled", "valid", "valid_us", "documented", "length_sum"]
    per_cg = weekly.groupBy("caregiver_id").agg(
        *[F.sum(c).alias(c) for c in additive],
        F.count_if(over).alias("weeks_with_overtime"),
        F.coalesce(M.exact_sum(F.when(over, F.col("week_us") - F.lit(limit))), F.lit(0)).alias("over_us"),
    )
    consistent = F.col("documented") * 100 >= F.col("visits") * 80
    detailed = F.col("length_sum") >= F.col("visits") * 100
    grade = (
        F.when(consistent & detailed, F.lit("Consistently Detailed"))
        .when(consistent, F.lit("Consistent"))
        .when(detailed, F.lit("Detailed When Present"))
        .otherwise(F.lit("Needs Improvement"))
    )
    issues = F.col("missed") + F.col("late") + F.col("cancelled")
    return (
        caregivers.select("caregiver_id", "agency_id")
        .join(per_cg, "caregiver_id")
        .select(
            "caregiver_id",
            "agency_id",
            F.col("visits").alias("total_visits"),
            M.percent("completed", "visits").alias("completion_rate_percent"),
            M.percent(issues, "visits").alias("reliability_issue_rate_percent"),
            F.when(
                F.col("valid") > 0, M.round_ratio("valid_us", F.col("valid") * F.lit(M.US_PER_MINUTE))
            ).alias("avg_actual_duration_minutes"),
            grade.alias("documentation_quality_category"),
            "weeks_with_overtime",
            M.us_to_hours_2("over_us").alias("total_overtime_hours"),
        )
    )


def monthly_agency_trend(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Monthly visits and completion, missed, late and cancelled rates per caregiver agency,
    with the change in visits against the previous calendar month."""
    per_cg = carelogs.groupBy("caregiver_id", M.month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(M.is_clocked()).alias("completed"),
        F.count_if(M.is_missed()).alias("missed"),
        F.count_if(M.is_late()).alias("late"),
        F.count_if(M.is_cancelled()).alias("cancelled"),
    )
    monthly = (
        per_cg.join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id")
        .groupBy("agency_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ["visits", "completed", "missed", "late", "cancelled"]])
    )
    prev = monthly.select(
        "agency_id", F.add_months("month", 1).alias("month"), F.col("visits").alias("prev_visits")
    )
    return monthly.join(prev, ["agency_id", "month"], "left").select(
        "agency_id",
        "month",
        "visits",
        M.percent("completed", "visits").alias("completion_rate_percent"),
        M.percent("missed", "visits").alias("missed_rate_percent"),
        M.percent("late", "visits").alias("late_rate_percent"),
        M.percent("cancelled", "visits").alias("cancelled_rate_percent"),
        M.percent(F.col("visits") - F.col("prev_visits"), "prev_visits").alias("visits_change_percent"),
    )


def scheduled_vs_actual(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Actual against scheduled time per caregiver over valid, well-scheduled visits."""
    a, s = M.actual_us(), M.scheduled_us()
    per_cg = (
        carelogs.where(M.is_valid() & (F.col("end_datetime") > F.col("start_datetime")))
        .groupBy("caregiver_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            M.exact_sum(s).alias("s_us"),
            M.exact_sum(a).alias("a_us"),
            M.exact_sum(F.greatest(a - s, F.lit(0))).alias("x_us"),
            F.count_if(a > s).alias("over_schedule_visits"),
        )
    )
    return (
        caregivers.select("caregiver_id", "agency_id")
        .join(per_cg, "caregiver_id")
        .select(
            "caregiver_id",
            "agency_id",
            "visits",
            M.us_to_hours_2("s_us").alias("scheduled_hours"),
            M.us_to_hours_2("a_us").alias("actual_hours"),
            M.us_to_hours_2("x_us").alias("excess_hours"),
            "over_schedule_visits",
        )
        .orderBy(F.desc("excess_hours"), "caregiver_id")
    )


def caregiver_tenure_cohorts(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Visit reliability by the calendar year of the caregiver's onboarding."""
    per_cg = _per_caregiver(carelogs)
    return (
        caregivers.select("caregiver_id", F.year("onboarding_date").alias("cohort_year"))
        .join(per_cg, "caregiver_id")
        .groupBy("cohort_year")
        .agg(
            F.count_distinct("caregiver_id").alias("caregivers"),
            *[F.sum(c).alias(c) for c in ["visits", "missed", "late", "completed"]],
        )
        .select(
            F.col("cohort_year").cast("int").alias("cohort_year"),
            "caregivers",
            "visits",
            M.percent("missed", "visits").alias("missed_rate_percent"),
            M.percent("late", "visits").alias("late_rate_percent"),
            M.percent("completed", "visits").alias("completion_rate_percent"),
        )
    )


def deactivated_caregiver_visits(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Clocked visits of caregivers whose profile is not active."""
    inactive = caregivers.where(~F.coalesce(F.lower(F.trim("status")) == "active", F.lit(False))).select(
        "caregiver_id", "status", "agency_id"
    )
    per_cg = (
        carelogs.where(F.col(M.CLOCK_IN).isNotNull())
        .groupBy("caregiver_id")
        .agg(
            F.count(F.lit(1)).alias("clocked_visits"),
            F.min(M.CLOCK_IN).alias("first_clock_in"),
            F.max(M.CLOCK_IN).alias("last_clock_in"),
        )
    )
    return inactive.join(per_cg, "caregiver_id").select(
        "caregiver_id", "status", "agency_id", "clocked_visits", "first_clock_in", "last_clock_in"
    )


def agency_attribution_mismatch(caregivers: DataFrame, carelogs: DataFrame) -> DataFrame:
    """Visits booked under another agency than their caregiver's own, per agency pair."""
    per_cg = carelogs.groupBy(
        "caregiver_id", F.col("agency_id").alias("visit_agency_id"), F.col("franchisor_id").alias("visit_franchisor_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    cg = caregivers.select(
        "caregiver_id",
        F.col("agency_id").alias("caregiver_agency_id"),
        F.col("franchisor_id").alias("caregiver_franchisor_id"),
    )
    return (
        per_cg.join(cg, "caregiver_id")
        .where(F.col("caregiver_agency_id") != F.col("visit_agency_id"))
        .groupBy("caregiver_agency_id", "visit_agency_id")
        .agg(
            F.sum("n").alias("visits"),
            F.count_distinct("caregiver_id").alias("caregivers"),
            F.coalesce(
                F.sum(F.when(F.col("visit_franchisor_id") != F.col("caregiver_franchisor_id"), F.col("n"))),
                F.lit(0),
            ).alias("franchisor_differs"),
        )
    )


# --------------------------------------------------------------- profile level


def caregiver_changes(caregivers_csv: DataFrame, caregivers: DataFrame) -> DataFrame:
    """Stored profiles whose values differ in the new snapshot, one row per changed column."""
    cols = CAREGIVERS.names
    first = first_per_key(clean_caregivers(caregivers_csv), "profile_id", cols + EXPORT_META)
    exp = first.select(*[F.col(c).alias(f"e_{c}") for c in cols])
    both = caregivers.join(exp, F.col("profile_id") == F.col("e_profile_id"))

    def render(c: Column, dtype: str) -> Column:
        if dtype == "timestamp_ntz":
            return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
        return c.cast("string")

    items = []
    for name, dtype, _ in CAREGIVERS.columns:
        if name == "profile_id":
            continue
        t = dtype.simpleString()
        items.append(
            F.when(
                ~F.col(name).eqNullSafe(F.col(f"e_{name}")),
                F.struct(
                    F.lit(name).alias("column_name"),
                    render(F.col(name), t).alias("stored_value"),
                    render(F.col(f"e_{name}"), t).alias("export_value"),
                ),
            )
        )
    return (
        both.select("profile_id", F.explode(F.array(*items)).alias("d"))
        .where(F.col("d").isNotNull())
        .select("profile_id", "d.column_name", "d.stored_value", "d.export_value")
    )


def caregiver_duplicate_people(caregivers: DataFrame) -> DataFrame:
    """Stored profiles sharing a normalised name and a birthday.

    Name parts are trimmed, decomposed (NFKD) with combining marks dropped
    (an Arrow-batched pandas helper, the one step Spark has no built-in
    for) and lower-cased.
    """

    def part(c: str) -> Column:
        return F.lower(strip_marks(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")))

    first, last = part("first_name"), part("last_name")
    usable = (
        F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & (F.col("_f") != "")
        & (F.col("_l") != "")
        & (F.col("_f") != "none")
        & (F.col("_l") != "none")
    )
    named = (
        caregivers.where(F.col("birthday_date").isNotNull())
        .select("profile_id", "agency_id", "birthday_date", "first_name", "last_name", first.alias("_f"), last.alias("_l"))
        .where(usable)
        .select("profile_id", "agency_id", "birthday_date", F.concat_ws(" ", "_f", "_l").alias("name_key"))
    )
    groups = (
        named.groupBy("name_key", "birthday_date").agg(F.count(F.lit(1)).alias("profiles")).where(F.col("profiles") >= 2)
    )
    return (
        named.join(groups.select("name_key", "birthday_date"), ["name_key", "birthday_date"], "left_semi")
        .groupBy("name_key", "birthday_date")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.array_sort(F.collect_list("profile_id")).alias("profile_ids"),
            F.count_distinct("agency_id").alias("agencies"),
        )
    )


# ------------------------------------------------------------------ job wrappers


@job
def visit_facts_job(spark, folder: str) -> DataFrame:
    return visit_facts(*_stored(spark, folder))


@job
def forgot_clock_out_job(spark, folder: str) -> DataFrame:
    return forgot_clock_out(_stored(spark, folder)[1])


@job
def char_count_mismatch_job(spark, folder: str) -> DataFrame:
    return char_count_mismatch(_stored(spark, folder)[1])


@job
def split_parent_integrity_job(spark, folder: str) -> DataFrame:
    return split_parent_integrity(_stored(spark, folder)[1])


@job
def late_arrival_histogram_job(spark, folder: str) -> DataFrame:
    return late_arrival_histogram(_stored(spark, folder)[1])


@job
def clock_method_mix_job(spark, folder: str) -> DataFrame:
    return clock_method_mix(_stored(spark, folder)[1])


@job
def agency_data_quality_job(spark, folder: str) -> DataFrame:
    return agency_data_quality(_stored(spark, folder)[1])


@job
def duplicate_visit_candidates_job(spark, folder: str) -> DataFrame:
    return duplicate_visit_candidates(_stored(spark, folder)[1])


@job
def approx_distinct_caregivers_job(spark, folder: str) -> DataFrame:
    return approx_distinct_caregivers(_stored(spark, folder)[1])


@job
def approx_duration_percentiles_job(spark, folder: str) -> DataFrame:
    return approx_duration_percentiles(_stored(spark, folder)[1])


@job
def audit_sample_visits_job(spark, folder: str) -> DataFrame:
    return audit_sample_visits(_stored(spark, folder)[1])


@job
def documentation_normalize_job(spark, folder: str) -> DataFrame:
    return documentation_normalize(_stored(spark, folder)[1])


@job
def documentation_repeated_words_job(spark, folder: str) -> DataFrame:
    return documentation_repeated_words(_stored(spark, folder)[1])


@job
def hourly_staffing_coverage_job(spark, folder: str) -> DataFrame:
    return hourly_staffing_coverage(_stored(spark, folder)[1])


@job
def caregiver_weekly_hours_job(spark, folder: str) -> DataFrame:
    return caregiver_weekly_hours(_stored(spark, folder)[1])


@job
def agency_weekly_hours_job(spark, folder: str) -> DataFrame:
    return agency_weekly_hours(*_stored(spark, folder))


@job
def franchisor_rollup_job(spark, folder: str) -> DataFrame:
    return franchisor_rollup(*_stored(spark, folder))


@job
def caregiver_scorecard_job(spark, folder: str) -> DataFrame:
    return caregiver_scorecard(*_stored(spark, folder))


@job
def monthly_agency_trend_job(spark, folder: str) -> DataFrame:
    return monthly_agency_trend(*_stored(spark, folder))


@job
def scheduled_vs_actual_job(spark, folder: str) -> DataFrame:
    return scheduled_vs_actual(*_stored(spark, folder))


@job
def caregiver_tenure_cohorts_job(spark, folder: str) -> DataFrame:
    return caregiver_tenure_cohorts(*_stored(spark, folder))


@job
def deactivated_caregiver_visits_job(spark, folder: str) -> DataFrame:
    return deactivated_caregiver_visits(*_stored(spark, folder))


@job
def agency_attribution_mismatch_job(spark, folder: str) -> DataFrame:
    return agency_attribution_mismatch(*_stored(spark, folder))


@job
def caregiver_changes_job(spark, folder: str) -> DataFrame:
    return caregiver_changes(read_table(spark, folder, "caregivers_csv"), read_table(spark, folder, "caregivers"))


@job
def caregiver_duplicate_people_job(spark, folder: str) -> DataFrame:
    return caregiver_duplicate_people(read_table(spark, folder, "caregivers"))
