"""Fixity audit of web archives: find damaged records by comparing hash trees of two replicas.

Each record's bytes are hashed. The hashes of a file's records are combined
over ranges of offsets, then those of neighbouring ranges over ever wider
ones, up to one root for each file. Two replicas are compared from the roots
down: only branches whose hashes differ are followed, so that sound files cost
one comparison each. A lost record moves all later ones of its file, so records
in differing ranges are matched by their ids, wherever they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.session import stored


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", file_records: int = 1000) -> DataFrame:
    """(file, offset, record_id, record) of web-archive files that hold the pages as resource records.

    Pages are dealt over files of about ``file_records`` records and ordered by
    id within them. A missing url or body is empty; repeated rows are repeated
    records.
    """
    files = max(1, -(-pages.count() // file_records))
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(F.col(url_col), F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    rows = pages.select(
        F.pmod(F.xxhash64(id_col, url_col), F.lit(files)).alias("file"), F.col(id_col).alias("record_id"), record.alias("record")
    )
    return with_offsets(rows)


def with_offsets(records: DataFrame) -> DataFrame:
    """(file, offset, record_id, record): records of (file, record_id, record) laid end to end in their files, by id."""
    in_file = Window.partitionBy("file").orderBy("record_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record")).over(in_file), F.lit(0))
    return records.select("file", offset.alias("offset"), "record_id", "record")


def hash_tree(records: DataFrame, range_bytes: int = 1 << 20, fanout: int = 16) -> list[DataFrame]:
    """Levels of (file, node, hash) from the record hashes to one root for each file; ``records`` has file, offset, record_id, record.

    The first level's nodes are offsets, with the record ids beside them; the next level's are ranges of
    ``range_bytes``, and each level above combines ``fanout`` neighbours. A
    missing record counts as one without bytes.
    """
    digest = F.sha2(F.coalesce("record", F.lit(b"")), 256)
    levels = [stored(records.select("file", "record_id", F.col("offset").cast("bigint").alias("node"), digest.alias("hash")), "record_hashes")]
    width = range_bytes
    while len(levels) == 1 or not levels[-1].where("node > 0").isEmpty():
        below = F.array_sort(F.collect_list(F.struct("node", "hash")))
        spelled = F.concat_ws(",", F.transform(below, lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"])))
        parent = F.floor(F.col("node") / width).alias("parent")
        levels.append(
            stored(
                levels[-1].groupBy("file", parent).agg(F.sha2(spelled, 256).alias("hash")).select("file", F.col("parent").alias("node"), "hash"),
                "range_hashes",
            )
        )
        width = fanout
    return levels


def audit_replica(original: DataFrame, replica: DataFrame, range_bytes: int = 1 << 20, fanout: int = 16) -> DataFrame:
    """(file, offset, record_id, fault) of every record that differs: 'changed', 'missing' from the replica or 'added' in it.

    Both tables have file, offset, record_id and record. Two empty tables, or
    equal ones, give an empty result. A record that only lies elsewhere in its
    file is sound. The offset is that in the original, or in the replica for an
    added record. Records that share an id, or have none, are matched by their
    bytes first and then in order.
    """
    left, right = hash_tree(original, range_bytes, fanout), hash_tree(replica, range_bytes, fanout)
    while len(left) != len(right):  # one replica's files end earlier: its roots count as roots of the wider range
        shorter = min(left, right, key=len)
        shorter.append(stored(shorter[-1].groupBy("file").agg(F.lit(0).cast("bigint").alias("node"), F.sha2(F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.struct("node", "hash"))), lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"]))), 256).alias("hash")), "range_hashes"))
    suspect = None
    for level in range(len(left) - 1, 0, -1):
        step = range_bytes if level == 1 else fanout
        a, b = left[level], right[level]
        if suspect is not None:
            above = F.floor(F.col("node") / fanout).alias("parent")
            a, b = (t.withColumn("parent", above).join(suspect, ["file", "parent"], "left_semi").drop("parent") for t in (a, b))
        differ = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), ["file", "node"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        suspect = stored(differ.select("file", F.col("node").alias("parent")), "suspect_ranges")
    at = F.floor(F.col("node") / range_bytes).alias("parent")
    a, b = (t[0].withColumn("parent", at).join(suspect, ["file", "parent"], "left_semi").drop("parent") for t in (left, right))
    same = ["file", "record_id", "hash"]
    lost, new = stored(unmatched(a, b, same), "lost_records"), stored(unmatched(b, a, same), "new_records")
    pairs = numbered(lost, ["file", "record_id"]).withColumnRenamed("node", "a").drop("hash").alias("l").join(
        numbered(new, ["file", "record_id"]).withColumnRenamed("node", "b").drop("hash").alias("n"),
        F.expr("l.file = n.file AND l.record_id <=> n.record_id AND l.nth = n.nth"),
        "full",
    )
    fault = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    return pairs.select(*(F.coalesce(*pair).alias(n) for n, pair in (("file", ("l.file", "n.file")), ("offset", ("a", "b")), ("record_id", ("l.record_id", "n.record_id")))), fault.alias("fault"))


def numbered(records: DataFrame, keys: list[str]) -> DataFrame:
    """Records with their place ``nth`` among those equal in ``keys``."""
    return records.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("node")))


def unmatched(records: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The records left over when each is paired with another one that is equal in ``keys``, NULLs included."""
    a, b = numbered(records, keys).alias("a"), numbered(others, keys).alias("b")
    return a.join(b, F.expr(" AND ".join(f"a.{k} <=> b.{k}" for k in [*keys, "nth"])), "left_anti").drop("nth")
