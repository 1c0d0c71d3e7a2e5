"""visitlake: home-care workforce and visit analytics on Apache Spark.

The library reads raw caregiver and visit exports, types and cleans them,
checks key and referential constraints, loads them idempotently into Parquet
tables, and computes attendance, reliability, duration, documentation and
overtime reports. Everything is expressed with DataFrame operations so the
work is partitioned and shuffled by Spark across a cluster.

Subpackages:

* ``functions``  -- column expressions (parsing rules, time arithmetic, exact rounding)
* ``sources``    -- table and CSV readers, atomic Parquet table writer, JDBC sink
* ``operators``  -- reusable table operators (dedup, percentiles, intervals, graphs)
* ``plans``      -- user-level jobs: cleaning, checks, loads, ETL runs and reports
* ``streaming``  -- Structured Streaming jobs over arriving export files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
