"""Parquet tables: reading the stored tables and committing appends atomically.

A managed table is a folder of *segments*, one sub-folder per committed
append. An append first writes its files into a hidden staging folder (a name
starting with ``_`` is ignored by Spark's file listing), then renames that
folder to a visible segment name in one directory rename. Readers therefore
see all rows of an append or none of them, a failed or interrupted append
leaves the table as it was, and a job restarted from the beginning can skip
keys that an earlier, committed append already holds.

A managed table can go on from a table stored elsewhere. Its rows are then read
where they lie, and appends are written beside them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_EARLIER = "_goes_on_from"  # names, in a managed table's folder, the table that it goes on from


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a table of the given data set."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s, jvm = _jvm_fs(spark, src)
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise RuntimeError(f"could not commit {src} as {dst}")


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _jvm_fs(spark, path)
    fs.mkdirs(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in ascending order, without those hidden from readers; none if it is absent."""
    fs, p, _ = _jvm_fs(spark, path)
    names = sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []
    return [n for n in names if n[0] not in "_."]


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType, goes_on_from: str | None = None) -> bool:
    """Create a managed table, empty or with the rows stored at ``goes_on_from``; keep an existing one untouched.

    Returns True when the table was created by this call.
    """
    if path_exists(spark, path):
        return False
    staging = f"{path}_creating-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([], schema).write.parquet(f"{staging}/seg-00000-schema")
    if goes_on_from:
        fs, p, _ = _jvm_fs(spark, f"{staging}/{_EARLIER}")
        out = fs.create(p)
        out.writeUTF(goes_on_from)
        out.close()
    try:
        _rename(spark, staging, path)
    except RuntimeError:
        if not path_exists(spark, path):
            raise
        return False
    return True


def _earlier(spark: SparkSession, path: str) -> list[str]:
    """The path of the table that a managed table goes on from, if any."""
    fs, p, _ = _jvm_fs(spark, f"{path}/{_EARLIER}")
    if not fs.exists(p):
        return []
    file = fs.open(p)
    try:
        return [file.readUTF()]
    finally:
        file.close()


def segments(spark: SparkSession, path: str) -> list[str]:
    """The paths whose rows make up a managed table. A committed one never changes."""
    return _earlier(spark, path) + [f"{path}/{name}" for name in folder_names(spark, path)]


def read_managed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All committed rows of a managed table."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path, *_earlier(spark, path))


def begin_append(df: DataFrame, path: str, *folders_by: str) -> str:
    """Write an append's rows into a hidden staging folder of the table, in sub-folders by the columns named."""
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders_by).parquet(staging, compression="zstd")
    return staging


def commit_append(spark: SparkSession, staging: str) -> str:
    """Make a staged append visible with a single directory rename."""
    table, name = staging.rsplit("/", 1)
    segment = f"{table}/seg-{name.split('-', 1)[1]}"
    _rename(spark, staging, segment)
    return segment


def write_together(tables: dict[str, DataFrame]) -> None:
    """Write each table to its path, all at the same time, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda item: item[1].write.parquet(item[0]), tables.items()))


def publish(spark: SparkSession, staging: str, path: str) -> str:
    """Make a staged folder visible at ``path``, which must be free, with a single rename."""
    if path_exists(spark, path):
        raise RuntimeError(f"{path} exists already")
    _rename(spark, staging, path)
    return path


def append_atomic(df: DataFrame, path: str) -> str:
    """Append ``df`` to a managed table in one atomic commit."""
    return commit_append(df.sparkSession, begin_append(df, path))


def seed_table(df: DataFrame, path: str) -> None:
    """Start a managed table at ``path`` holding the rows of ``df``."""
    create_table_if_absent(df.sparkSession, path, df.schema)
    append_atomic(df, path)


def replace_folder_atomic(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new content of ``path``, replacing earlier output.

    The rows are written next to the target first; the old folder is moved
    aside and the new one renamed into place, so a reader sees either the old
    or the new output, never a partial one.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    parent = path.rstrip("/").rsplit("/", 1)[0]
    # Hidden from readers of the parent folder: Spark skips names that start
    # with an underscore, unless they contain "=" as partition folders do.
    staging = f"{parent}/_new-{tag}"
    df.write.parquet(staging)
    if path_exists(spark, path):
        _rename(spark, path, f"{parent}/_old-{tag}")
    _rename(spark, staging, path)


def replace_rows(df: DataFrame, path: str) -> None:
    """Make ``df`` the whole content of the managed table at ``path``, which it may read from.

    The new rows are written in full before the table's folder is moved aside
    and the new one renamed into its place. A stop in between leaves the table
    missing, never incomplete; ``finish_replace`` then completes the exchange.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    tag = uuid.uuid4().hex[:12]
    df.write.parquet(f"{parent}/_write-{name}-{tag}/seg-{tag}")
    _rename(spark, f"{parent}/_write-{name}-{tag}", f"{parent}/_next-{name}-{tag}")
    _rename(spark, path, f"{parent}/_last-{name}-{tag}")
    _rename(spark, f"{parent}/_next-{name}-{tag}", path)


def finish_replace(spark: SparkSession, path: str) -> None:
    """Complete an exchange of the table's rows that was stopped between its two renames."""
    if path_exists(spark, path):
        return
    parent, name = path.rstrip("/").rsplit("/", 1)
    fs, pattern, _ = _jvm_fs(spark, f"{parent}/_last-{name}-*")
    for last in fs.globStatus(pattern) or []:
        waiting = f"{parent}/_next-{last.getPath().getName().removeprefix('_last-')}"
        if path_exists(spark, waiting):
            _rename(spark, waiting, path)
            return
