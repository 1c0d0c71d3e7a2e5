"""Moving old visits out of the live table into an archive by month.

The archive is written first, in one commit, and only visits that it holds
leave the live table. A run that was stopped anywhere is simply started again:
visits already archived are not written a second time, and an exchange of the
live table that was cut short is completed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.functions import measures as M
from visitlake.operators.graphs import with_marked_descendants
from visitlake.schema import CARELOGS
from visitlake.session import job, run_folder
from visitlake.sources import tables as TB

CUTOFF = dt.datetime(2025, 3, 3)
ARCHIVE = T.StructType([*CARELOGS.schema.fields, T.StructField("archive_month", T.DateType())])


def closed_visits(carelogs: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Visits that began before ``cutoff`` and from which no later visit descends, with their ``archive_month``.

    A visit whose split parts go on after the cutoff stays, so that the chain
    of every remaining visit is complete.
    """
    young = F.coalesce(F.col("start_datetime") >= M.instant(cutoff), F.lit(True))
    staying = with_marked_descendants(carelogs.select("carelog_id", "parent_id", young.alias("young")), "carelog_id", "parent_id", "young")
    return carelogs.join(staying, "carelog_id", "left_anti").withColumn("archive_month", M.month_start())


def read_archive(spark: SparkSession, archive: str, month: dt.date | None = None) -> DataFrame:
    """Archived visits with their ``archive_month``; of one month only, no other month's files are read."""
    path = f"{archive}/*/month={month}" if month else archive
    return TB.read_managed(spark, path, ARCHIVE)


def archive_old_visits(spark: SparkSession, live: str, archive: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Move the closed visits of the managed table ``live`` to ``archive``; returns all archived visits.

    All columns move unchanged. A second run with the same cutoff commits
    nothing.
    """
    TB.finish_replace(spark, live)
    TB.create_table_if_absent(spark, archive, ARCHIVE)
    visits = TB.read_managed(spark, live, CARELOGS.schema)
    archived = read_archive(spark, archive).select("carelog_id")
    moving = closed_visits(visits, cutoff).join(archived, "carelog_id", "left_anti")
    staged = TB.begin_append(moving.withColumn("month", F.col("archive_month").cast("string")), archive, "month")
    if not read_archive(spark, staged).isEmpty():
        TB.commit_append(spark, staged)
    found = read_archive(spark, archive)
    if not visits.join(found, "carelog_id", "left_semi").isEmpty():
        TB.replace_rows(visits.join(found, "carelog_id", "left_anti"), live)
    return found


@job
def archive_old_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The visits that leave a table of the stored visits, with the month they are archived under."""
    run = run_folder(spark, "archive")
    TB.create_table_if_absent(spark, f"{run}/carelogs", CARELOGS.schema, TB.table_path(folder, "carelogs"))
    return archive_old_visits(spark, f"{run}/carelogs", f"{run}/archive").select("carelog_id", "archive_month")
