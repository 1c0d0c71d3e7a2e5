"""Appending loaded tables to a relational database over JDBC.

The typed caregivers and visits can be copied to a relational database,
1,000 rows per batched statement by default. Spark writes each
partition over its own connection and commits per partition, so the append
is not atomic across the table: load into a staging table and switch it in
inside the database when readers must never see a partial append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = 1000,
    writers: int | None = None,
) -> None:
    """Append ``df`` to ``table`` at ``url`` in batches of ``batch_rows`` rows.

    ``writers`` caps the number of concurrent connections (partitions).
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode("append")
        .option("batchsize", batch_rows)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )
