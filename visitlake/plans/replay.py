"""A second chance for visits whose caregiver was unknown when they arrived.

Visit exports arrive daily, caregiver exports later. Visits that name an
unknown caregiver wait in a quarantine table, cleaned and with the record they
came from. A replay loads those whose caregiver has arrived and keeps the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlake.plans.etl import Targets, exports_of, targets_over
from visitlake.plans.loading import caregiver_keys, lenient_load
from visitlake.schema import CAREGIVERS, CARELOGS
from visitlake.session import job, run_folder, stored
from visitlake.sources import tables as TB

QUARANTINE = T.StructType(
    [
        *CARELOGS.schema.fields,
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)


def quarantine_visits(orphans: DataFrame, quarantine: str) -> None:
    """Add cleaned visits to the quarantine table, except those that already wait there."""
    spark = orphans.sparkSession
    TB.finish_replace(spark, quarantine)
    TB.create_table_if_absent(spark, quarantine, QUARANTINE)
    waiting = TB.read_managed(spark, quarantine, QUARANTINE).select("carelog_id")
    TB.append_atomic(orphans.select(*QUARANTINE.names).join(waiting, "carelog_id", "left_anti"), quarantine)


def replay_rejected_visits(spark: SparkSession, quarantine: str, targets: Targets) -> DataFrame:
    """Load the quarantined visits whose caregiver is stored by now; all others wait on.

    Returns one row per quarantined visit with its record and ``outcome``,
    'loaded' or 'waiting'. Loaded visits are appended in one commit before they
    leave the quarantine, and a visit that is already stored is not appended
    again, so a replay stopped anywhere is simply repeated.
    """
    TB.finish_replace(spark, quarantine)
    known = caregiver_keys(spark, targets.caregivers).distinct().withColumn("_known", F.lit(True))
    visits = TB.read_managed(spark, quarantine, QUARANTINE).join(known, "caregiver_id", "left")
    outcome = F.when(F.col("_known"), "loaded").otherwise("waiting")
    visits = stored(visits.withColumn("outcome", outcome).drop("_known"), "replayed")
    loaded, waiting = (visits.where(F.col("outcome") == o) for o in ("loaded", "waiting"))
    if not loaded.isEmpty():
        have = TB.read_managed(spark, targets.carelogs, CARELOGS.schema).select("carelog_id")
        new = loaded.select(*CARELOGS.names).join(have, "carelog_id", "left_anti")
        staged = TB.begin_append(new, targets.carelogs)
        if not TB.read_managed(spark, staged, CARELOGS.schema).isEmpty():
            TB.commit_append(spark, staged)
        TB.replace_rows(waiting.select(*QUARANTINE.names), quarantine)
    return visits.select("carelog_id", "caregiver_id", "source_file", "record_no", "outcome")


def load_visits_first(
    spark: SparkSession, caregivers_csv: DataFrame, carelogs_csv: DataFrame, targets: Targets, quarantine: str, work: str
) -> None:
    """Load visit exports against the caregivers stored so far, quarantine the orphans, then load the caregiver export."""
    known = caregiver_keys(spark, targets.caregivers)
    visits = lenient_load(spark, CARELOGS, carelogs_csv, targets.carelogs, f"{work}/visits", parent_keys=known)
    quarantine_visits(visits.orphans, quarantine)
    lenient_load(spark, CAREGIVERS, caregivers_csv, targets.caregivers, f"{work}/caregivers")


@job
def replay_rejected_visits_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a replay does with the visits that arrived before the caregivers they name."""
    run = run_folder(spark, "replay")
    targets = targets_over(spark, folder, run)
    load_visits_first(spark, *exports_of(spark, folder), targets, f"{run}/quarantine", f"{run}/work")
    return replay_rejected_visits(spark, f"{run}/quarantine", targets)
