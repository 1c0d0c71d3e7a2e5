"""Independent DuckDB formulations of the staffing and payroll checks."""

from __future__ import annotations

from visitlake.plans.cleaning_sql import CARELOG_UPSERT_LATEST_SQL, DOCUMENTATION_NORMALIZE_SQL

STAFFING_CAPACITY_SQL = """
WITH w AS (SELECT DISTINCT date_trunc('week', start_datetime)::TIMESTAMP AS week_start FROM carelogs
           WHERE start_datetime IS NOT NULL),
p AS (SELECT DISTINCT caregiver_id, agency_id, coalesce(first_name = 'Open' AND last_name = 'Shift', false) AS open
      FROM caregivers),
due AS (
  SELECT c.caregiver_id, w.week_start, greatest(coalesce(c.weekly_minutes, 0), 0) AS minutes
  FROM caregiver_contracts c JOIN w
    ON w.week_start >= c.valid_from AND (c.valid_to IS NULL OR w.week_start <= c.valid_to)
  QUALIFY row_number() OVER (PARTITION BY c.caregiver_id, w.week_start
                             ORDER BY c.valid_from DESC, c.contract_no DESC) = 1),
v AS (SELECT caregiver_id, agency_id, date_trunc('week', start_datetime)::TIMESTAMP AS week_start,
             date_diff('microsecond', start_datetime, end_datetime) / 3.6e9 AS hours
      FROM carelogs WHERE coalesce(status, 1) NOT IN (0, -1) AND end_datetime > start_datetime),
per_person AS (
  SELECT p.agency_id, p.caregiver_id, w.week_start, coalesce(any_value(due.minutes), 0) / 60.0 AS c,
         coalesce(sum(v.hours), 0) AS s
  FROM p CROSS JOIN w
  LEFT JOIN due ON due.caregiver_id = p.caregiver_id AND due.week_start = w.week_start
  LEFT JOIN v ON v.caregiver_id = p.caregiver_id AND v.week_start = w.week_start
  WHERE NOT p.open GROUP BY ALL),
parts AS (
  SELECT agency_id, week_start, c, s, greatest(c - s, 0) AS spare, greatest(s - c, 0) AS over_, 0 AS open_ FROM per_person
  UNION ALL
  SELECT v.agency_id, v.week_start, 0, 0, 0, 0, v.hours FROM v JOIN p ON p.caregiver_id = v.caregiver_id WHERE p.open)
SELECT agency_id, week_start, sum(c)::DOUBLE AS contracted_hours, sum(s)::DOUBLE AS scheduled_hours,
       sum(spare)::DOUBLE AS spare_hours, sum(over_)::DOUBLE AS over_hours, sum(open_)::DOUBLE AS open_hours
FROM parts GROUP BY ALL HAVING sum(c) > 0 OR sum(s) > 0 OR sum(open_) > 0
"""

_CLOCKED = """SELECT caregiver_id, date_trunc('week', start_datetime)::TIMESTAMP AS week_start,
  sum(coalesce(date_diff('microsecond', clock_in_actual_datetime, clock_out_actual_datetime), 0)) AS us
  FROM {visits} WHERE start_datetime < TIMESTAMP '2025-03-31' GROUP BY ALL"""

PAYROLL_ADJUSTMENTS_SQL = f"""
WITH merged AS ({CARELOG_UPSERT_LATEST_SQL}),
b AS ({_CLOCKED.format(visits="carelogs")}),
a AS ({_CLOCKED.format(visits="merged")}),
d AS (SELECT coalesce(a.caregiver_id, b.caregiver_id) AS caregiver_id, coalesce(a.week_start, b.week_start) AS week_start,
             coalesce(b.us, 0) AS old, coalesce(a.us, 0) AS new
      FROM a FULL JOIN b ON a.caregiver_id IS NOT DISTINCT FROM b.caregiver_id AND a.week_start = b.week_start)
SELECT caregiver_id, week_start, old / 3.6e9 AS hours_before, new / 3.6e9 AS hours_after,
       (new - old) / 3.6e9 AS hours_change,
       (greatest(new - 144000000000, 0) - greatest(old - 144000000000, 0)) / 3.6e9 AS overtime_change
FROM d WHERE abs(new - old) >= 60000000
"""

COPIED_NOTES_SQL = f"""
WITH t AS ({DOCUMENTATION_NORMALIZE_SQL}),
v AS (SELECT carelog_id, any_value(caregiver_id) AS caregiver_id, any_value(start_datetime) AS s FROM carelogs GROUP BY ALL)
SELECT v.caregiver_id, lower(t.clean_text) AS note, count(*)::BIGINT AS visits, min(v.s) AS first_start, max(v.s) AS last_start
FROM t JOIN v USING (carelog_id) WHERE t.clean_length >= 10 GROUP BY ALL HAVING count(*) > 1
"""
