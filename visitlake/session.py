"""Session helpers: shared scratch storage and UTC handling."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, load targets and streaming checkpoints of the
    library live below it, so every executor can read what another wrote and a
    lost executor never takes a stage's input with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        # A single-machine session: its own disk is the shared storage.
        root = tempfile.mkdtemp(prefix="visitlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/visitlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result below the checkpoint root and read it back.

    Cuts the lineage at the cost of one write: later branches read the files
    instead of computing ``df`` again, and lost executors take nothing along.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_utc(spark: SparkSession) -> None:
    """Reports and parsers work on UTC wall-clock time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession) -> None:
    """UTC wall-clock time and a known checkpoint folder for a job."""
    use_utc(spark)
    checkpoint_root(spark)


def job(fn):
    """Mark a function of (spark, folder) as a job and prepare the session for it."""

    @functools.wraps(fn)
    def run(spark: SparkSession, folder: str, *args, **kwargs):
        prepare(spark)
        return fn(spark, folder, *args, **kwargs)

    return run
