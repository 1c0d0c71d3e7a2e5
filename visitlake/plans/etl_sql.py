"""Independent DuckDB formulation of the lenient ETL decisions.

One statement per output: the rejected records with their reason, the
per-table run metrics and the reject summary by export day. Views
``caregivers``, ``carelogs``, ``caregivers_csv`` and ``carelogs_csv`` hold the
stored tables and the landed exports.
"""

from __future__ import annotations

from visitlake.plans.cleaning_sql import blank_sql, instant_sql
from visitlake.plans.reports_sql import rnd
from visitlake.schema import CAREGIVERS, CARELOGS, TableSpec

ORDER = "exported_at, source_file, record_no"


def _reason(spec: TableSpec) -> str:
    ids = [c for c in spec.required if c not in spec.schedule]
    missing_id = " OR ".join(f"{c} IS NULL OR trim({c}, ' ') = ''" for c in ids)
    too_long = " OR ".join(f"coalesce(length(rtrim({c}, ' ')) > {n}, false)" for c, n in spec.text_limits.items())
    branches = []
    if spec.schedule:
        branches.append(
            f"WHEN {instant_sql('start_datetime')} IS NULL OR {instant_sql('end_datetime')} IS NULL THEN 'missing_schedule'"
        )
    branches += [f"WHEN {missing_id} THEN 'missing_id'", f"WHEN {too_long} THEN 'too_long'"]
    return "CASE " + " ".join(branches) + " END"


LENIENT_STEPS = f"""
cg_body AS (SELECT *, {_reason(CAREGIVERS)} AS reason FROM caregivers_csv WHERE NOT {blank_sql(CAREGIVERS)}),
cg_first AS (SELECT * FROM cg_body WHERE reason IS NULL
             QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY {ORDER}) = 1),
cg_new AS (SELECT * FROM cg_first f WHERE NOT EXISTS (SELECT 1 FROM caregivers s WHERE s.profile_id = f.profile_id)),
cg_flag AS (
  SELECT *, CASE WHEN caregiver_id IN (SELECT caregiver_id FROM caregivers WHERE caregiver_id IS NOT NULL)
                   OR row_number() OVER (PARTITION BY caregiver_id ORDER BY {ORDER}) > 1
                 THEN 'caregiver_id_taken' END AS late
  FROM cg_new),
known AS (SELECT caregiver_id FROM caregivers UNION ALL SELECT caregiver_id FROM cg_flag WHERE late IS NULL),
cl_body AS (SELECT *, {_reason(CARELOGS)} AS reason FROM carelogs_csv WHERE NOT {blank_sql(CARELOGS)}),
cl_first AS (SELECT * FROM cl_body WHERE reason IS NULL
             QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY {ORDER}) = 1),
cl_new AS (SELECT * FROM cl_first f WHERE NOT EXISTS (SELECT 1 FROM carelogs s WHERE s.carelog_id = f.carelog_id)),
cl_flag AS (
  SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.caregiver_id = cl_new.caregiver_id)
                 THEN 'unknown_caregiver' END AS late
  FROM cl_new),
rejects AS (
  SELECT 'caregivers' AS table_name, source_file, record_no, reason, exported_at FROM cg_body WHERE reason IS NOT NULL
  UNION ALL SELECT 'caregivers', source_file, record_no, late, exported_at FROM cg_flag WHERE late IS NOT NULL
  UNION ALL SELECT 'carelogs', source_file, record_no, reason, exported_at FROM cl_body WHERE reason IS NOT NULL
  UNION ALL SELECT 'carelogs', source_file, record_no, late, exported_at FROM cl_flag WHERE late IS NOT NULL)
"""

REJECT_TREND_SQL = f"""
WITH {LENIENT_STEPS},
weeks AS (SELECT DISTINCT date_trunc('week', exported_at)::TIMESTAMP AS w
          FROM (SELECT exported_at FROM caregivers_csv UNION ALL SELECT exported_at FROM carelogs_csv)),
r AS (SELECT reason, date_trunc('week', exported_at)::TIMESTAMP AS w, count(*) AS n FROM rejects GROUP BY ALL),
grid AS (SELECT k.reason, weeks.w, coalesce(r.n, 0) AS n
         FROM (SELECT DISTINCT reason FROM r) k CROSS JOIN weeks
         LEFT JOIN r ON r.reason = k.reason AND r.w IS NOT DISTINCT FROM weeks.w)
SELECT g.reason, g.w AS week_start, g.n::BIGINT AS rejected, (g.n - p.n)::BIGINT AS change
FROM grid g LEFT JOIN grid p ON p.reason = g.reason AND p.w = g.w - INTERVAL 7 DAY
"""

# Without export times, records are taken in order of file name and position.
CSV_FOLDER_LOAD_SQL = f"""
WITH {LENIENT_STEPS.replace(ORDER, "source_file, record_no")}
SELECT 'caregivers' AS table_name, profile_id AS row_id, caregiver_id, source_file, record_no, NULL::VARCHAR AS documentation
FROM cg_flag WHERE late IS NULL
UNION ALL
SELECT 'carelogs', carelog_id, caregiver_id, source_file, record_no, nullif(documentation, '')
FROM cl_flag WHERE late IS NULL
"""

ETL_RUN_LENIENT_SQL = f"WITH {LENIENT_STEPS} SELECT table_name, source_file, record_no, reason FROM rejects"

ETL_ROW_COUNTS_SQL = f"""
WITH {LENIENT_STEPS},
m AS (
  SELECT 'caregivers' AS table_name, (SELECT count(*) FROM caregivers_csv) AS records,
         (SELECT count(*) FROM caregivers_csv WHERE {blank_sql(CAREGIVERS)}) AS blank,
         (SELECT count(*) FROM rejects WHERE table_name = 'caregivers') AS rejected,
         (SELECT count(*) FROM cg_body WHERE reason IS NULL) - (SELECT count(*) FROM cg_first) AS duplicates,
         (SELECT count(*) FROM cg_first) - (SELECT count(*) FROM cg_new) AS already_stored,
         (SELECT count(*) FROM cg_flag WHERE late IS NULL) AS added
  UNION ALL
  SELECT 'carelogs', (SELECT count(*) FROM carelogs_csv),
         (SELECT count(*) FROM carelogs_csv WHERE {blank_sql(CARELOGS)}),
         (SELECT count(*) FROM rejects WHERE table_name = 'carelogs'),
         (SELECT count(*) FROM cl_body WHERE reason IS NULL) - (SELECT count(*) FROM cl_first),
         (SELECT count(*) FROM cl_first) - (SELECT count(*) FROM cl_new),
         (SELECT count(*) FROM cl_flag WHERE late IS NULL))
SELECT table_name, records::BIGINT AS records, blank::BIGINT AS blank, (records - blank)::BIGINT AS read,
       rejected::BIGINT AS rejected, duplicates::BIGINT AS duplicates, already_stored::BIGINT AS already_stored,
       added::BIGINT AS added
FROM m
"""

REJECT_SUMMARY_SQL = f"""
WITH {LENIENT_STEPS},
landed AS (
  SELECT 'caregivers' AS table_name, exported_at::DATE AS export_date, count(*) AS n FROM caregivers_csv
  WHERE NOT {blank_sql(CAREGIVERS)} GROUP BY ALL
  UNION ALL
  SELECT 'carelogs', exported_at::DATE, count(*) FROM carelogs_csv WHERE NOT {blank_sql(CARELOGS)} GROUP BY ALL),
r AS (SELECT table_name, reason, exported_at::DATE AS export_date, count(*) AS rejected,
             count(DISTINCT source_file) AS files FROM rejects GROUP BY ALL)
SELECT r.table_name, r.reason, r.export_date, r.rejected::BIGINT AS rejected, r.files::BIGINT AS files,
       {rnd("100 * r.rejected", "l.n")}::DOUBLE AS share_percent
FROM r JOIN landed l ON l.table_name = r.table_name AND l.export_date = r.export_date
"""
