"""Independent DuckDB formulations of the load, history, audit and report-run queries."""

from __future__ import annotations

from visitlake.plans.cleaning_sql import (
    CLEAN_CAREGIVERS_SQL,
    CLEAN_CARELOGS_SQL,
    bad_integer_sql,
    blank_sql,
    instant_sql,
    kept_where,
)
from visitlake.schema import CAREGIVERS, CARELOGS, TableSpec

ORDER = "exported_at, source_file, record_no"


def _violations(spec: TableSpec) -> str:
    conds = [f"{c} IS NULL" for c in spec.required]
    conds += [f"length(rtrim({c}, ' ')) > {n}" for c, n in spec.text_limits.items()]
    conds.append("bad_integer")
    return " OR ".join(conds)


def _strict_load(spec: TableSpec, clean: str, stored: str, extra_fail: str) -> str:
    cols = ", ".join(spec.names)
    return f"""
WITH c AS ({clean}),
viol AS (SELECT count(*) AS n FROM c WHERE {_violations(spec)}),
first AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY {ORDER}) = 1),
new AS (SELECT * FROM first f WHERE NOT EXISTS (SELECT 1 FROM {stored} s WHERE s.{spec.key} = f.{spec.key})),
bad AS (SELECT count(*) AS n FROM new WHERE {extra_fail})
SELECT {cols} FROM {stored}
UNION ALL SELECT {cols} FROM new WHERE (SELECT n FROM viol) = 0 AND (SELECT n FROM bad) = 0
"""


LOAD_CAREGIVERS_SQL = _strict_load(
    CAREGIVERS,
    CLEAN_CAREGIVERS_SQL,
    "caregivers",
    "caregiver_id IN (SELECT caregiver_id FROM caregivers WHERE caregiver_id IS NOT NULL) "
    "OR caregiver_id IN (SELECT caregiver_id FROM new GROUP BY caregiver_id HAVING count(*) > 1)",
)

LOAD_CARELOGS_SQL = _strict_load(
    CARELOGS,
    CLEAN_CARELOGS_SQL,
    "carelogs",
    "NOT EXISTS (SELECT 1 FROM caregivers g WHERE g.caregiver_id = new.caregiver_id)",
)

LOAD_PARTITIONED_BY_AGENCY_SQL = f"SELECT {', '.join(CARELOGS.names)} FROM carelogs"

CAREGIVER_STATUS_HISTORY_SQL = f"""
WITH c AS ({CLEAN_CAREGIVERS_SQL}),
pf AS (SELECT profile_id, status, exported_at, source_file, record_no FROM c
       QUALIFY row_number() OVER (PARTITION BY profile_id, source_file ORDER BY {ORDER}) = 1),
ev AS (
  SELECT profile_id, status, NULL::TIMESTAMP AS valid_from, 0 AS src, NULL::TIMESTAMP AS e, NULL::VARCHAR AS f,
         NULL::BIGINT AS r FROM caregivers
  UNION ALL SELECT profile_id, status, exported_at, 1, exported_at, source_file, record_no FROM pf),
o AS (SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS i FROM ev
      WINDOW w AS (PARTITION BY profile_id ORDER BY src, e NULLS FIRST, f NULLS FIRST, r NULLS FIRST)),
k AS (SELECT * FROM o WHERE i = 1 OR prev IS DISTINCT FROM status)
SELECT profile_id, status, valid_from, lead(valid_from) OVER w2 AS valid_to, lead(1) OVER w2 IS NULL AS is_current
FROM k WINDOW w2 AS (PARTITION BY profile_id ORDER BY src, e NULLS FIRST, f NULLS FIRST, r NULLS FIRST)
"""


def _audit(spec: TableSpec, source: str) -> str:
    short = " OR ".join(f"{c} IS NULL" for c in spec.header)
    start = instant_sql("start_datetime") if spec.schedule else "NULL::TIMESTAMP"
    return f"""
SELECT * FROM (
  WITH pos AS (SELECT source_file, record_no, count(*) AS c FROM {source} GROUP BY ALL),
  f1 AS (SELECT source_file, count(*) AS records, bool_or(c > 1) AS landed_twice FROM pos GROUP BY ALL),
  once AS (SELECT *, {blank_sql(spec)} AS is_blank, ({short}) AS is_short, ({kept_where(spec)}) AS is_kept,
                  {start} AS start_ts
           FROM {source} QUALIFY row_number() OVER (PARTITION BY source_file, record_no) = 1),
  f2 AS (SELECT source_file, max(exported_at) AS exported_at, count(*) FILTER (WHERE is_blank) AS blank,
                count(*) FILTER (WHERE is_short) AS short, count(*) FILTER (WHERE NOT is_blank AND NOT is_kept) AS dropped,
                min(start_ts) FILTER (WHERE is_kept) AS min_start, max(start_ts) FILTER (WHERE is_kept) AS max_start
         FROM once GROUP BY ALL),
  rk AS (SELECT source_file, sum(n - 1) AS repeated FROM (
           SELECT source_file, {spec.key} AS k, count(*) AS n FROM once WHERE NOT is_blank GROUP BY ALL) GROUP BY ALL)
  SELECT '{spec.name}' AS table_name, f2.source_file, f2.exported_at, f1.records::BIGINT AS records, f1.landed_twice,
         f2.blank::BIGINT AS blank, f2.short::BIGINT AS short, coalesce(rk.repeated, 0)::BIGINT AS repeated_keys,
         f2.dropped::BIGINT AS dropped,
         {"f2.min_start, f2.max_start" if spec.schedule else "NULL::TIMESTAMP AS min_start, NULL::TIMESTAMP AS max_start"}
  FROM f2 JOIN f1 USING (source_file) LEFT JOIN rk USING (source_file))
"""


EXPORT_FILE_AUDIT_SQL = _audit(CAREGIVERS, "caregivers_csv") + " UNION ALL " + _audit(CARELOGS, "carelogs_csv")

__all__ = [
    "LOAD_CAREGIVERS_SQL",
    "LOAD_CARELOGS_SQL",
    "LOAD_PARTITIONED_BY_AGENCY_SQL",
    "CAREGIVER_STATUS_HISTORY_SQL",
    "EXPORT_FILE_AUDIT_SQL",
    "bad_integer_sql",
]
