"""Keeping the nine reports up to date at the cost of each load instead of the whole history.

A refresh counts the visits of the segments that were appended since the last
one and adds them to the counts kept from before. Each refresh is one folder,
``refresh-000001`` and so on, that appears in a single rename. It holds the
reports under their names, the counts, and the durations of the visits that it
counted, in order, so that a search for unusual durations skips the files in
the middle. Only the last folder's reports and counts matter, but the durations
of all of them. Visits themselves are read once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.operators.percentiles import histogram, histogram_percentiles
from visitlake.plans import reports as R
from visitlake.plans.etl import exports_of, run_lenient, targets_over
from visitlake.schema import CAREGIVERS, CARELOGS
from visitlake.session import job, run_folder
from visitlake.sources import tables as TB

# Counts that add up over separate sets of visits, and the columns that they are counted by.
COUNTS = {
    "caregiver_counts": (R.caregiver_counts, ["caregiver_id"]),
    "week_counts": (R.caregiver_week_hours, ["caregiver_id", "week_start"]),
    "pattern_counts": (R.pattern_counts, ["caregiver_id", "day_of_week", "time_period"]),
    "note_counts": (R.note_counts, []),
    "duration_counts": (lambda visits: histogram(R.valid_durations(visits), "us"), ["v"]),
}


def added_up(counts: DataFrame, earlier: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of two tables of counts, in the types of the first."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in counts.schema if f.name not in keys]
    return counts.unionByName(earlier).groupBy(*keys).agg(*sums)


def refresh_reports(spark: SparkSession, caregivers: DataFrame, visits: str, folder: str) -> str:
    """Bring the reports in ``folder`` up to date with the managed table ``visits``; returns the new refresh's path.

    The first refresh counts every visit. Later ones read no segment a second
    time, unless one has gone: then the table was rewritten, as by archiving,
    and is counted anew. A refresh that was stopped leaves nothing that a later
    one reads.
    """
    done = TB.folder_names(spark, folder)
    last = f"{folder}/{done[-1]}" if done else None
    segments = TB.segments(spark, visits)
    counted = {r["segment"]: r["durations"] for r in spark.read.parquet(f"{last}/counted").collect()} if last else {}
    if not counted.keys() <= set(segments):
        last, counted = None, {}
    number = int(done[-1].rsplit("-", 1)[1]) + 1 if done else 1
    name, staging = f"refresh-{number:06d}", f"{folder}/_refresh-{uuid.uuid4().hex}"

    new = [s for s in segments if s not in counted]
    arrived = spark.read.schema(CARELOGS.schema).option("recursiveFileLookup", "true").parquet(*new) if new else spark.createDataFrame([], CARELOGS.schema)
    rows = [*counted.items(), *((s, name) for s in new)]
    parts = {
        "counted": spark.createDataFrame(rows, "segment string, durations string").coalesce(1),
        # Many visits may last equally long: their ids spread them over files.
        "durations": R.valid_durations(arrived).repartitionByRange("us", "carelog_id").sortWithinPartitions("us"),
    }
    for part, (count, keys) in COUNTS.items():
        parts[part] = count(arrived)
        if last:
            parts[part] = added_up(parts[part], spark.read.parquet(f"{last}/{part}"), keys)
    TB.write_together({f"{staging}/{part}": rows for part, rows in parts.items()})

    per_caregiver, weeks, patterns, notes, lengths = (spark.read.parquet(f"{staging}/{part}") for part in COUNTS)
    durations = spark.read.parquet(f"{staging}/durations", *(f"{folder}/{d}/durations" for d in sorted(set(counted.values()))))
    found = {
        "report_top_performers": R.top_performers_of(caregivers, per_caregiver),
        "report_reliability": R.reliability_of(caregivers, per_caregiver),
        "report_visit_duration": R.visit_duration_of(caregivers, per_caregiver),
        "report_duration_outliers": R.duration_outliers_of(caregivers, durations, histogram_percentiles(lengths, [0.1, 0.9])),
        "report_documentation": R.documentation_of(caregivers, per_caregiver),
        "report_data_quality": R.data_quality_of(notes),
        "report_caregiver_overtime": R.caregiver_overtime_of(caregivers, weeks),
        "report_agency_overtime": R.agency_overtime_of(caregivers, weeks),
        "report_schedule_patterns": R.schedule_patterns_of(caregivers, patterns),
    }
    TB.write_together({f"{staging}/{report}": rows for report, rows in found.items()})
    return TB.publish(spark, staging, f"{folder}/{name}")


def report_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Per report, its rows in two refreshes and how many of the later one have no equal in the earlier."""
    changes = []
    for report in R.REPORTS:
        old, new = (spark.read.parquet(f"{path}/{report}") for path in (before, after))
        both = old.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).unionByName(new.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
        rows = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in (F.col("_old"), F.col("_new"), F.when(F.col("_old") == 0, F.col("_new")))]
        names = ("rows_before", "rows_after", "rows_changed")
        changes.append(rows.agg(*(c.alias(n) for c, n in zip(total, names))).select(F.lit(report).alias("report_name"), *names))
    result = changes[0]
    for change in changes[1:]:
        result = result.unionByName(change)
    return result


@job
def reports_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """How the nine reports change when the exports are loaded beside the stored tables."""
    run = run_folder(spark, "reports_refresh")
    targets = targets_over(spark, folder, run)

    def refresh() -> str:
        return refresh_reports(spark, TB.read_managed(spark, targets.caregivers, CAREGIVERS.schema), targets.carelogs, f"{run}/reports")

    before = refresh()
    run_lenient(spark, *exports_of(spark, folder), targets, f"{run}/work")
    return report_changes(spark, before, refresh())
