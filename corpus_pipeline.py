"""From a raw corpus to packed training sequences.

Toxic documents go first, so that they cost nothing further on. Exact copies go
before near copies, which need more work for each document. Documents that
hold passages of the benchmark are removed once each text is looked at only
once, and what remains is packed.

Every stage takes the documents that its predecessor kept, with all their
columns, and returns those that it keeps in the same form; the last returns the
place of every piece of every document. Empty tables pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import decontaminate, exact_dedup, packing, simhash, toxicity
from visitlake.session import job, stored
from visitlake.sources.tables import read_table


def _as_one_column(docs: DataFrame) -> DataFrame:
    """The whole row in one column, out of the way of the columns that an operator adds."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as one column beside a key that no other row has, in the order of the ids, rows without one last.

    Written, as the key would differ each time it is computed.
    """
    doc_id = F.col("document.doc_id")
    key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), F.monotonically_increasing_id().alias("row"))
    return stored(_as_one_column(docs).withColumn("key", key), "keyed_documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below 0.7, learned from the labelled ones that are not held out."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.score_toxicity(_as_one_column(docs), model, "document.text").where("score < 0.7").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text, white space aside."""
    marked = exact_dedup.mark_copies(_keyed(docs), "key", "document.text")
    return marked.where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    rows = _keyed(docs).withColumn("row", F.col("key.row"))
    groups = simhash.near_duplicates(rows, "key", "document.text", shingle_words=3, distance=2)
    return rows.join(groups.where("key.row = component_id.row").select("key.row"), "row", "left_semi").select("document.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth are passages of the benchmark."""
    found = decontaminate.find_benchmark_passages(_as_one_column(docs), read_table(spark, folder, "benchmark"), "document.text")
    return found.where(~decontaminate.contaminated()).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens; TOKENIZER_DIR holds the vocabulary."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("packing", pack_sequences),
]


@job
def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
