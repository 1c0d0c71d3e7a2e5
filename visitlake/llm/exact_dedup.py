"""Exact deduplication: documents with the same text, white space aside.

Texts are grouped by a 128-bit hash of their normal form, so that only short
rows are shuffled to find the groups. The texts of groups with several rows
are then compared byte by byte; where two different texts share a hash, their
group is split. Grouping and comparing both pre-aggregate within each task,
so a text that fills a third of the corpus reaches the next stage once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.session import job, stored
from visitlake.sources.tables import read_table

_WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; a missing text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Add keep_id, group_size and kept to every document.

    Documents belong together when their texts are equal without white space;
    a missing text equals an empty one. Of a group, the row with the most
    characters stays, then the one with the smallest id; rows repeated with
    the same id stay or go together. ``keep_id`` names the id that stays.
    Columns of these names in ``docs`` are replaced. An empty table gives an
    empty result.
    """
    own = ["keep_id", "group_size", "kept"]
    docs = docs.drop(*own).withColumn("_hash", digest(without_white_space(F.col(text_col))))
    rows = docs.select("_hash", F.col(id_col).alias("_id"), F.coalesce(F.length(text_col), F.lit(0)).alias("_length"))
    shared = rows.groupBy("_hash").count().where("count > 1")
    texts = (
        docs.select("_hash", without_white_space(F.col(text_col)).alias("_normal"))
        .join(shared, "_hash", "left_semi")
        .groupBy("_hash", "_normal")
        .agg(F.count("*").alias("_n"))
    )
    clashes = texts.groupBy("_hash").count().where("count > 1")
    variants = stored(texts.join(clashes, "_hash", "left_semi").select("_hash", "_normal"), "clashes")
    key = ["_hash"]
    if not variants.isEmpty():
        key = ["_hash", "_variant"]
        numbered = variants.withColumn("_variant", F.sha2("_normal", 256))
        docs = (
            docs.withColumn("_normal", without_white_space(F.col(text_col)))
            .join(numbered, ["_hash", "_normal"], "left")
            .drop("_normal")
            .withColumn("_variant", F.coalesce("_variant", F.lit("")))
        )
        rows = docs.select(*key, F.col(id_col).alias("_id"), F.coalesce(F.length(text_col), F.lit(0)).alias("_length"))
    groups = rows.groupBy(*key).agg(
        F.min(F.struct((-F.col("_length")).alias("l"), F.col("_id").isNull().alias("n"), F.col("_id").alias("id"))).alias("_first"),
        F.count("*").alias("group_size"),
    )
    return (
        docs.join(groups, key)
        .withColumn("keep_id", F.col("_first.id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
        .drop("_hash", "_variant", "_first")
    )


@job
def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the hash of its text without white space."""
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(without_white_space(F.col("text")), 256))
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
