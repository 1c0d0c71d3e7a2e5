"""Per-caregiver timelines: work shifts, on-time streaks, double bookings and overlaps.

Sequence logic runs through ``visitlake.operators.sequences``, which splits
every caregiver's timeline into day buckets, so the placeholder caregiver
that holds a large share of all visits is spread over many tasks. Overlap
pairs are found with an equi-join on (caregiver, hour slot) instead of a
per-caregiver self-join, so only visits near each other in time are ever
compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.functions import measures as M
from visitlake.operators.as_of import as_of_join
from visitlake.operators.sequences import following, running
from visitlake.session import job
from visitlake.sources.tables import read_table


def caregiver_shift_sessions(carelogs: DataFrame, break_minutes: int = 60) -> DataFrame:
    """Merge each caregiver's valid visits into shifts separated by breaks over ``break_minutes``.

    A visit opens a new shift unless its clock-in is at most ``break_minutes``
    after the latest clock-out of the earlier visits (a running maximum);
    the shift number is then a running count of openings.
    """
    valid = carelogs.where(M.is_valid()).select(
        "caregiver_id", "carelog_id", M.CLOCK_IN, M.CLOCK_OUT, M.actual_us().alias("us")
    )
    order = [F.col(M.CLOCK_IN), F.col("carelog_id")]
    day = F.to_date(M.CLOCK_IN)
    with_prev = running(
        valid, ["caregiver_id"], order, day, F.col(M.CLOCK_OUT), "max", "_prev_out", inclusive=False
    )
    opens = F.col("_prev_out").isNull() | (
        F.col(M.CLOCK_IN) > F.col("_prev_out") + F.make_dt_interval(mins=F.lit(break_minutes))
    )
    numbered = running(
        with_prev.withColumn("_opens", opens.cast("long")),
        ["caregiver_id"],
        order,
        day,
        F.col("_opens"),
        "sum",
        "shift_no",
    )
    return (
        numbered.groupBy("caregiver_id", "shift_no")
        .agg(
            F.min(M.CLOCK_IN).alias("shift_start"),
            F.max(M.CLOCK_OUT).alias("shift_end"),
            F.count(F.lit(1)).alias("visits"),
            M.exact_sum("us").alias("us"),
        )
        .select(
            "caregiver_id",
            "shift_start",
            "shift_end",
            "visits",
            M.us_to_minutes("us").alias("worked_minutes"),
            M.us_to_minutes(M.elapsed_us("shift_start", "shift_end")).alias("span_minutes"),
        )
    )


def on_time_streaks(carelogs: DataFrame, late_minutes: int = 30) -> DataFrame:
    """Longest and current runs of consecutive on-time visits per caregiver.

    Non-cancelled visits are ordered by scheduled start; a running count of
    visits that are *not* on time labels the runs (gaps and islands), and
    the runs are then aggregated per caregiver.
    """
    visits = carelogs.where(~F.coalesce(F.col("status").isin(0, -1), F.lit(False))).select(
        "caregiver_id",
        "carelog_id",
        "start_datetime",
        (F.col(M.CLOCK_IN).isNotNull() & ~M.is_late(late_minutes)).alias("on_time"),
    )
    order = [F.col("start_datetime"), F.col("carelog_id")]
    runs = running(
        visits,
        ["caregiver_id"],
        order,
        F.to_date("start_datetime"),
        (~F.col("on_time")).cast("long"),
        "sum",
        "run_no",
    )
    per_run = runs.groupBy("caregiver_id", "run_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("on_time").alias("len"),
        F.min(F.when(F.col("on_time"), F.col("start_datetime"))).alias("streak_start"),
    )
    return per_run.groupBy("caregiver_id").agg(
        F.sum("n").alias("visits"),
        F.max("len").alias("longest_streak"),
        F.max_by("len", "run_no").alias("current_streak"),
        F.min_by(
            F.when(F.col("len") > 0, F.col("streak_start")), F.struct(-F.col("len"), F.col("run_no"))
        ).alias("longest_streak_start"),
    )


def schedule_conflicts(carelogs: DataFrame) -> DataFrame:
    """Double bookings per caregiver among non-cancelled, positive-length scheduled visits.

    A sweep over start (+1) and end (-1) events, ends first at equal times
    since intervals are half-open: the running sum before a start event is
    the number of earlier visits still open, which counts each overlapping
    pair once; its maximum after the start is the peak concurrency. A visit
    is in a conflict when some earlier visit is open at its start or the
    next visit to start does so before it ends.
    """
    iv = carelogs.where(
        ~F.coalesce(F.col("status").isin(0, -1), F.lit(False)) & (F.col("end_datetime") > F.col("start_datetime"))
    ).select("caregiver_id", "carelog_id", "start_datetime", "end_datetime")
    events = iv.select(
        "caregiver_id",
        "carelog_id",
        F.col("start_datetime").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(1).cast("long").alias("delta"),
    ).unionByName(
        iv.select(
            "caregiver_id",
            "carelog_id",
            F.col("end_datetime").alias("t"),
            F.lit(0).alias("kind"),
            F.lit(-1).cast("long").alias("delta"),
        )
    )
    swept = running(
        events,
        ["caregiver_id"],
        [F.col("t"), F.col("kind"), F.col("carelog_id")],
        F.to_date("t"),
        F.col("delta"),
        "sum",
        "open_after",
    ).where(F.col("kind") == 1)
    starts = following(
        iv,
        ["caregiver_id"],
        [F.col("start_datetime"), F.col("carelog_id")],
        F.to_date("start_datetime"),
        F.col("start_datetime"),
        "next_start",
    )
    per_visit = swept.select("caregiver_id", "carelog_id", (F.col("open_after") - 1).alias("open_before"), "open_after").join(
        starts.select("caregiver_id", "carelog_id", "end_datetime", "next_start"), ["caregiver_id", "carelog_id"]
    )
    in_conflict = (F.col("open_before") > 0) | F.coalesce(F.col("next_start") < F.col("end_datetime"), F.lit(False))
    return (
        per_visit.groupBy("caregiver_id")
        .agg(
            F.sum("open_before").alias("conflicting_pairs"),
            F.count_if(in_conflict).alias("conflicting_visits"),
            F.max("open_after").alias("max_concurrent"),
        )
        .where(F.col("conflicting_pairs") > 0)
    )


def overlapping_clocked_visits(carelogs: DataFrame) -> DataFrame:
    """Pairs of valid visits of one caregiver whose clocked intervals overlap.

    Each visit is listed under every hour slot its interval covers; the
    other visit of a pair is matched only in the slot where it starts, so a
    pair is produced exactly once and only visits within the same hours are
    compared.
    """
    valid = carelogs.where(M.is_valid()).select(
        "caregiver_id", "carelog_id", F.col(M.CLOCK_IN).alias("s"), F.col(M.CLOCK_OUT).alias("e")
    )
    first = F.date_trunc("hour", F.col("s")).cast("timestamp_ntz")
    last = F.date_trunc("hour", F.col("e") - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    covering = valid.select(
        "caregiver_id",
        F.col("carelog_id").alias("a_id"),
        F.col("s").alias("a_s"),
        F.col("e").alias("a_e"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("slot"),
    )
    starting = valid.select(
        "caregiver_id",
        F.col("carelog_id").alias("b_id"),
        F.col("s").alias("b_s"),
        F.col("e").alias("b_e"),
        F.date_trunc("hour", F.col("s")).cast("timestamp_ntz").alias("slot"),
    )
    # b starts inside a's interval, and a starts first (ties broken by id).
    pairs = covering.join(starting, ["caregiver_id", "slot"]).where(
        (F.col("b_s") >= F.col("a_s"))
        & (F.col("b_s") < F.col("a_e"))
        & ((F.col("b_s") > F.col("a_s")) | (F.col("b_id") > F.col("a_id")))
    )
    return pairs.select(
        "caregiver_id",
        F.least("a_id", "b_id").alias("first_carelog_id"),
        F.greatest("a_id", "b_id").alias("second_carelog_id"),
        M.us_to_minutes(M.elapsed_us(F.col("b_s"), F.least("a_e", "b_e"))).alias("overlap_minutes"),
    )


def visits_by_status_at_time(carelogs: DataFrame, caregivers: DataFrame, history: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """The status of each visit's caregiver when the visit began, and today's.

    ``history`` holds status versions by profile_id, as ``caregiver_status_history``
    gives them: those of a stored profile reach back without a beginning. Both
    are NULL for visits of a caregiver who isn't stored.
    """
    profiles = caregivers.groupBy("caregiver_id").agg(F.min("profile_id").alias("profile_id"))
    today = history.where("is_current").select("profile_id", F.col("status").alias("status_now"))
    versions = history.join(profiles, "profile_id").join(today, "profile_id")
    versions = versions.select("caregiver_id", "valid_from", "valid_to", F.col("status").alias("status_then"), "status_now")
    visits = carelogs.select("carelog_id", "caregiver_id", "start_datetime")
    return as_of_join(visits, versions, "caregiver_id", "start_datetime", ["status_then", "status_now"], hot_rows).drop("start_datetime")


@job
def caregiver_shift_sessions_job(spark, folder: str) -> DataFrame:
    return caregiver_shift_sessions(read_table(spark, folder, "carelogs"))


@job
def on_time_streaks_job(spark, folder: str) -> DataFrame:
    return on_time_streaks(read_table(spark, folder, "carelogs"))


@job
def schedule_conflicts_job(spark, folder: str) -> DataFrame:
    return schedule_conflicts(read_table(spark, folder, "carelogs"))


@job
def overlapping_clocked_visits_job(spark, folder: str) -> DataFrame:
    return overlapping_clocked_visits(read_table(spark, folder, "carelogs"))


def caregiver_travel_gaps(carelogs: DataFrame, tight_minutes: int = 15) -> DataFrame:
    """Time between one valid visit's clock-out and the caregiver's next clock-in.

    Consecutive valid visits (ordered by clock-in, then carelog_id) form a
    transition; a negative gap means the next visit began before this one
    ended. Per caregiver: transitions, overlapping ones, tight ones (gap from
    0 up to ``tight_minutes``), and the mean and approximate median gap in
    minutes. The next visit is found per day bucket, so a caregiver with a
    huge share of visits is still spread over many tasks.
    """
    valid = carelogs.where(M.is_valid()).select("caregiver_id", "carelog_id", M.CLOCK_IN, M.CLOCK_OUT)
    order = [F.col(M.CLOCK_IN), F.col("carelog_id")]
    nxt = following(valid, ["caregiver_id"], order, F.to_date(M.CLOCK_IN), F.col(M.CLOCK_IN), "next_in")
    gaps = nxt.where(F.col("next_in").isNotNull()).select(
        "caregiver_id", M.elapsed_us(F.col(M.CLOCK_OUT), F.col("next_in")).alias("gap_us")
    )
    tight = F.lit(tight_minutes * M.US_PER_MINUTE)
    return gaps.groupBy("caregiver_id").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_if(F.col("gap_us") < 0).alias("overlapping"),
        F.count_if((F.col("gap_us") >= 0) & (F.col("gap_us") < tight)).alias("tight"),
        M.round_ratio(M.exact_sum("gap_us"), F.count(F.lit(1)) * F.lit(M.US_PER_MINUTE)).alias("mean_gap_minutes"),
        M.us_to_minutes(F.percentile_approx("gap_us", 0.5, 10000)).alias("median_gap_minutes"),
    )


@job
def caregiver_travel_gaps_job(spark, folder: str) -> DataFrame:
    return caregiver_travel_gaps(read_table(spark, folder, "carelogs"))
