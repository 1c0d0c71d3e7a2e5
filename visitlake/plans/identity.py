"""Identity and lineage queries solved as graph problems on Spark.

* ``caregiver_identity_clusters``: profiles linked through a shared
  normalised email or phone, transitively (connected components).
* ``split_chain_roots``: the original visit every split visit descends from
  (a walk along parent references).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.operators.graphs import connected_components, walk_to_root
from visitlake.session import job
from visitlake.sources.tables import read_table


def contact_links(caregivers: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """(profile_id, key) links: normalised email and normalised phone digits."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    phone = F.regexp_replace(F.col("phone_number"), r"[^0-9]", "")
    emails = caregivers.select("profile_id", F.concat(F.lit("e:"), email).alias("key")).where(
        email.isNotNull() & (email != "") & (email != "none")
    )
    phones = caregivers.select("profile_id", F.concat(F.lit("p:"), phone).alias("key")).where(
        F.length(phone) >= min_phone_digits
    )
    return emails.unionByName(phones)


def caregiver_identity_clusters(caregivers: DataFrame) -> DataFrame:
    """Profiles that share an email or phone with another profile, directly or through others."""
    labels = connected_components(contact_links(caregivers), node="profile_id", key="key")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
        .select("profile_id", F.col("label").alias("cluster_id"), "cluster_size")
    )


def split_chain_roots(carelogs: DataFrame) -> DataFrame:
    """For each visit with a parent: the visit its chain of parents ends at, how far, and how."""
    return walk_to_root(carelogs.select("carelog_id", "parent_id"), "carelog_id", "parent_id").select(
        F.col("id").alias("carelog_id"), "root_id", "depth", "ended"
    )


@job
def caregiver_identity_clusters_job(spark, folder: str) -> DataFrame:
    return caregiver_identity_clusters(read_table(spark, folder, "caregivers"))


@job
def split_chain_roots_job(spark, folder: str) -> DataFrame:
    return split_chain_roots(read_table(spark, folder, "carelogs"))
