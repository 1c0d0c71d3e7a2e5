"""Staffing and payroll checks over stored visits: capacity against contracts, paid
weeks that later exports correct, and notes copied from visit to visit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.plans.analytics import documentation_normalize
from visitlake.plans.maintenance import carelog_upsert_latest
from visitlake.session import job
from visitlake.sources.tables import read_table


def contracted_time(contracts: DataFrame, weeks: DataFrame) -> DataFrame:
    """(caregiver_id, week_start, contracted_us) for each of the given ``week_start`` that a contract covers.

    The contract valid on the week's Monday counts; of several, the one that
    began last, then the largest contract_no. Missing and negative times are 0.
    """
    # Each contract is laid out over its own Mondays, within the span of the weeks asked for.
    span = weeks.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi")).first()
    if span.lo is None:
        span = (dt.datetime(1970, 1, 5), dt.datetime(1970, 1, 5))
    lo, hi = (M.instant(d).cast("date") for d in span)
    began = F.greatest(F.date_add(M.week_start(F.date_sub("valid_from", 1)).cast("date"), 7), lo)
    ended = F.least(F.coalesce("valid_to", hi), hi)
    return (
        contracts.where("valid_from IS NOT NULL")
        .select("caregiver_id", "valid_from", "contract_no", "weekly_minutes", began.alias("b"), ended.alias("e"))
        .where("b <= e")
        .select("*", F.explode(F.expr("sequence(b, e, INTERVAL 7 DAYS)")).alias("monday"))
        .withColumn("week_start", F.col("monday").cast("timestamp_ntz"))
        .join(weeks, "week_start", "left_semi")
        .groupBy("caregiver_id", "week_start")
        .agg(F.max_by("weekly_minutes", F.struct("valid_from", "contract_no")).alias("minutes"))
        .select(
            "caregiver_id",
            "week_start",
            (F.greatest(F.coalesce("minutes", F.lit(0)), F.lit(0)).cast("long") * F.lit(M.US_PER_MINUTE)).alias("contracted_us"),
        )
    )


def is_placeholder() -> Column:
    """Whether a profile is the placeholder caregiver that open shifts are booked to."""
    return F.coalesce((F.col("first_name") == "Open") & (F.col("last_name") == "Shift"), F.lit(False))


def staffing_capacity(caregivers: DataFrame, carelogs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracted against scheduled hours per agency and week, with open shifts.

    A caregiver's capacity in a week comes from the contract valid on its
    Monday; of several, the one that began last. Visits of the placeholder
    caregiver 'Open Shift' are open: they count for the visit's own agency.
    """
    weeks = carelogs.where("start_datetime IS NOT NULL").select(M.week_start().alias("week_start")).distinct()
    capacity = contracted_time(contracts, weeks).select(
        "caregiver_id",
        "week_start",
        F.lit(None).cast("string").alias("visit_agency"),
        F.col("contracted_us").alias("capacity"),
        F.lit(0).cast("decimal(28,0)").alias("scheduled"),
    )
    load = (
        carelogs.where(~M.is_cancelled() & (M.scheduled_us() > 0))
        .groupBy("caregiver_id", M.week_start().alias("week_start"), F.col("agency_id").alias("visit_agency"))
        .agg(M.exact_sum(M.scheduled_us()).alias("scheduled"))
        .withColumn("capacity", F.lit(0).cast("long"))
    )
    people = caregivers.select("caregiver_id", "agency_id", is_placeholder().alias("open")).distinct()
    weekly = (
        capacity.unionByName(load)
        .join(people, "caregiver_id")
        .groupBy(
            F.when(F.col("open"), F.col("visit_agency")).otherwise(F.col("agency_id")).alias("agency_id"),
            "week_start",
            "caregiver_id",
            "open",
        )
        .agg(F.sum("capacity").alias("capacity"), M.exact_sum("scheduled").alias("scheduled"))
    )
    staff, spare = ~F.col("open"), F.col("capacity") - F.col("scheduled")
    figures = {
        "contracted_hours": F.when(staff, F.col("capacity")),
        "scheduled_hours": F.when(staff, F.col("scheduled")),
        "spare_hours": F.when(staff & (spare > 0), spare),
        "over_hours": F.when(staff & (spare < 0), -spare),
        "open_hours": F.when(F.col("open"), F.col("scheduled")),
    }
    return (
        weekly.groupBy("agency_id", "week_start")
        .agg(*[F.coalesce(M.us_to_hours(M.exact_sum(v)), F.lit(0.0)).alias(k) for k, v in figures.items()])
        .where(F.greatest(*figures) > 0)
    )


def payroll_adjustments(
    before: DataFrame, after: DataFrame, unpaid_from: dt.datetime = dt.datetime(2025, 3, 31), weekly_hours: int = 40
) -> DataFrame:
    """Paid caregiver weeks whose clocked time differs between two states of the visits.

    Differences under a minute are no correction: exports may carry whole seconds only.
    """
    week = M.week_start().alias("week_start")
    none = F.lit(0).cast("long")

    def side(visits: DataFrame, old: bool) -> DataFrame:
        us = M.worked_us()
        return visits.where(F.col("start_datetime") < M.instant(unpaid_from)).select(
            "caregiver_id", week, (us if old else none).alias("b"), (none if old else us).alias("a")
        )

    def overtime(us):
        return F.greatest(F.col(us) - F.lit(weekly_hours * M.US_PER_HOUR), none)

    return (
        side(before, True)
        .unionByName(side(after, False))
        .groupBy("caregiver_id", "week_start")
        .agg(M.exact_sum("b").alias("b"), M.exact_sum("a").alias("a"))
        .where(F.abs(F.col("a") - F.col("b")) >= M.US_PER_MINUTE)
        .select(
            "caregiver_id",
            "week_start",
            M.us_to_hours("b").alias("hours_before"),
            M.us_to_hours("a").alias("hours_after"),
            M.us_to_hours(F.col("a") - F.col("b")).alias("hours_change"),
            M.us_to_hours(overtime("a") - overtime("b")).alias("overtime_change"),
        )
    )


def copied_notes(carelogs: DataFrame, min_length: int = 10) -> DataFrame:
    """Notes that a caregiver uses word for word on several visits, ignoring markup and case."""
    text = documentation_normalize(carelogs, "caregiver_id", "start_datetime")
    return (
        text.where(F.col("clean_length") >= min_length)
        .groupBy("caregiver_id", F.lower("clean_text").alias("note"))
        .agg(
            F.count("*").alias("visits"),
            F.min("start_datetime").alias("first_start"),
            F.max("start_datetime").alias("last_start"),
        )
        .where("visits > 1")
    )


@job
def staffing_capacity_job(spark, folder: str) -> DataFrame:
    return staffing_capacity(*(read_table(spark, folder, t) for t in ("caregivers", "carelogs", "caregiver_contracts")))


@job
def payroll_adjustments_job(spark, folder: str) -> DataFrame:
    exports, caregivers, visits = (read_table(spark, folder, t) for t in ("carelogs_csv", "caregivers", "carelogs"))
    return payroll_adjustments(visits, carelog_upsert_latest(exports, caregivers, visits))


@job
def copied_notes_job(spark, folder: str) -> DataFrame:
    return copied_notes(read_table(spark, folder, "carelogs"))
