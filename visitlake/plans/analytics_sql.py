"""Independent DuckDB formulations of the analytics queries, used to test the Spark plans.

Views ``caregivers``, ``carelogs`` and ``caregivers_csv`` are expected.
Durations are integer microseconds; rounding uses the exact integer form of
``reports_sql.rnd``.
"""

from __future__ import annotations

from visitlake.plans.reports_sql import CLOCKED, US, VALID, rnd

HOUR = 3_600_000_000
LATE = "coalesce(clock_in_actual_datetime > start_datetime + INTERVAL 30 MINUTE, false)"
CANCELLED = "coalesce(l.status IN (0, -1), false)"
DOCUMENTED = "coalesce(length(trim(documentation, ' ')) > 0, false)"
SCHED = "(epoch_us(end_datetime) - epoch_us(start_datetime))"
WORKED = f"(CASE WHEN {CLOCKED} THEN {US} ELSE 0 END)"

VISIT_FACTS_SQL = f"""
SELECT l.carelog_id, l.caregiver_id, c.agency_id AS caregiver_agency_id,
       CASE WHEN NOT {CLOCKED} THEN 'missing'
            WHEN clock_in_actual_datetime >= clock_out_actual_datetime THEN 'inconsistent'
            ELSE 'valid' END AS clock_class,
       {US}::DOUBLE / 60000000.0 AS actual_minutes,
       {SCHED}::DOUBLE / 60000000.0 AS scheduled_minutes,
       clock_in_actual_datetime IS NULL AS missed, {LATE} AS late, {CANCELLED} AS cancelled,
       date_trunc('week', start_datetime) AS week_start, dayname(start_datetime) AS day_name,
       hour(start_datetime)::INT AS start_hour, {DOCUMENTED} AS documented
FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id
"""

FORGOT_CLOCK_OUT_SQL = f"""
SELECT carelog_id, caregiver_id, agency_id, start_datetime,
       {rnd(US, str(HOUR))}::DOUBLE AS actual_hours, {rnd(SCHED, str(HOUR))}::DOUBLE AS scheduled_hours,
       {rnd(f"({US} - {SCHED})", str(HOUR))}::DOUBLE AS excess_hours
FROM carelogs
WHERE {CLOCKED} AND {US} > 16 * {HOUR} AND {US} > {SCHED} + 4 * {HOUR}
"""

CHAR_COUNT_MISMATCH_SQL = """
SELECT carelog_id, agency_id, general_comment_char_count,
       coalesce(length(documentation), 0)::INT AS actual_length,
       (general_comment_char_count - coalesce(length(documentation), 0))::INT AS difference
FROM carelogs
WHERE general_comment_char_count IS NOT NULL AND general_comment_char_count <> coalesce(length(documentation), 0)
"""

SPLIT_PARENT_INTEGRITY_SQL = """
WITH x AS (
  SELECT carelog_id, parent_id, split,
         CASE WHEN parent_id = carelog_id THEN 'self_parent'
              WHEN parent_id IS NOT NULL AND parent_id NOT IN (SELECT carelog_id FROM carelogs) THEN 'dangling_parent'
              WHEN parent_id IS NOT NULL AND NOT coalesce(split, false) THEN 'parent_without_split'
              WHEN coalesce(split, false) AND parent_id IS NULL THEN 'split_without_parent' END AS problem
  FROM carelogs)
SELECT * FROM x WHERE problem IS NOT NULL
"""

LATE_ARRIVAL_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT agency_id, epoch_us(clock_in_actual_datetime) - epoch_us(start_datetime) AS d
  FROM carelogs WHERE clock_in_actual_datetime IS NOT NULL),
b AS (
  SELECT agency_id,
         CASE WHEN d < -15 * 60000000::BIGINT THEN 'early >15' WHEN d < 0 THEN 'early 0-15'
              WHEN d < 5 * 60000000::BIGINT THEN 'on time 0-5' WHEN d <= 30 * 60000000::BIGINT THEN 'late 5-30'
              WHEN d <= 60 * 60000000::BIGINT THEN 'late 30-60' WHEN d <= 120 * 60000000::BIGINT THEN 'late 60-120'
              ELSE 'late >120' END AS bucket, count(*) AS visits
  FROM v GROUP BY ALL)
SELECT agency_id, bucket, visits::BIGINT AS visits,
       {rnd("100 * visits", "sum(visits) OVER (PARTITION BY agency_id)")}::DOUBLE AS share_percent
FROM b
"""

CLOCK_METHOD_MIX_SQL = f"""
WITH b AS (
  SELECT agency_id, clock_in_method, clock_out_method, count(*) AS visits,
         count(*) FILTER (WHERE {LATE}) AS late_visits
  FROM carelogs GROUP BY ALL)
SELECT agency_id, clock_in_method, clock_out_method, visits::BIGINT AS visits,
       {rnd("100 * visits", "sum(visits) OVER (PARTITION BY agency_id)")}::DOUBLE AS share_percent,
       late_visits::BIGINT AS late_visits
FROM b
"""

AGENCY_DATA_QUALITY_SQL = f"""
WITH r AS (
  SELECT agency_id, count(*) AS total,
         count(*) FILTER (WHERE documentation IS NULL OR length(trim(documentation, ' ')) = 0) AS r0,
         count(*) FILTER (WHERE length(trim(documentation, ' ')) BETWEEN 1 AND 9) AS r1,
         count(*) FILTER (WHERE length(documentation) > 1000) AS r2,
         count(*) FILTER (WHERE documentation LIKE '%performed performed%' OR documentation LIKE '%completed completed%'
                          OR documentation LIKE '%provided provided%') AS r3,
         count(*) FILTER (WHERE documentation LIKE '%<%' OR documentation LIKE '%&%') AS r4
  FROM carelogs GROUP BY agency_id),
u AS (
  SELECT agency_id, total, 'Empty or Missing Documentation' AS data_quality_issue, r0 AS n FROM r
  UNION ALL SELECT agency_id, total, 'Unusually Short Documentation (<10 characters)', r1 FROM r
  UNION ALL SELECT agency_id, total, 'Unusually Long Documentation (>1000 characters)', r2 FROM r
  UNION ALL SELECT agency_id, total, 'Suspicious Repetitive Patterns', r3 FROM r
  UNION ALL SELECT agency_id, total, 'Contains HTML or Special Characters', r4 FROM r)
SELECT agency_id, data_quality_issue, n::BIGINT AS occurrences,
       {rnd("100 * n", "total")}::DOUBLE AS percentage_of_agency_visits
FROM u
"""

DUPLICATE_VISIT_CANDIDATES_SQL = """
SELECT caregiver_id, start_datetime, end_datetime, count(*)::BIGINT AS copies,
       list_sort(list(carelog_id)) AS carelog_ids, coalesce(bool_or(coalesce(split, false)), false) AS any_split
FROM carelogs GROUP BY caregiver_id, start_datetime, end_datetime
HAVING count(DISTINCT carelog_id) >= 2
"""

HOURLY_STAFFING_COVERAGE_SQL = f"""
WITH v AS (
  SELECT agency_id, caregiver_id, clock_in_actual_datetime AS s, clock_out_actual_datetime AS e
  FROM carelogs WHERE {VALID}),
x AS (
  SELECT agency_id, caregiver_id, s, e, h AS hour_start
  FROM v, LATERAL unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS t(h))
SELECT agency_id, date_trunc('hour', hour_start) AS hour_start, count(DISTINCT caregiver_id)::BIGINT AS caregivers,
       count(*)::BIGINT AS visits,
       sum(epoch_us(least(e, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour_start)))::DOUBLE / 60000000.0
         AS clocked_minutes
FROM x GROUP BY ALL
"""

CAREGIVER_WEEKLY_HOURS_SQL = f"""
WITH w AS (
  SELECT caregiver_id, date_trunc('week', start_datetime) AS week_start, count(*) AS visits,
         count(*) FILTER (WHERE {CLOCKED}) AS clocked_visits, sum({WORKED}) AS us
  FROM carelogs GROUP BY ALL)
SELECT caregiver_id, week_start, visits::BIGINT AS visits, clocked_visits::BIGINT AS clocked_visits,
       us::DOUBLE / {HOUR}.0 AS hours,
       CASE WHEN us > 40 * {HOUR} THEN (us - 40 * {HOUR})::DOUBLE / {HOUR}.0 ELSE 0.0 END AS overtime_hours
FROM w
"""

AGENCY_WEEKLY_HOURS_SQL = f"""
WITH cw AS (
  SELECT l.caregiver_id, date_trunc('week', start_datetime) AS week_start, count(*) AS visits, sum({WORKED}) AS us
  FROM carelogs l GROUP BY ALL),
a AS (
  SELECT c.agency_id, week_start, sum(visits) AS visits, count(DISTINCT cw.caregiver_id) AS caregivers,
         sum(us) AS us, count(*) FILTER (WHERE us > 40 * {HOUR}) AS over40
  FROM cw JOIN caregivers c ON c.caregiver_id = cw.caregiver_id GROUP BY ALL)
SELECT agency_id, week_start, visits::BIGINT AS visits, caregivers::BIGINT AS caregivers,
       us::DOUBLE / {HOUR}.0 AS hours, (us::DOUBLE / {HOUR}.0) / caregivers AS hours_per_caregiver,
       over40::BIGINT AS caregivers_over_40
FROM a
"""

FRANCHISOR_ROLLUP_SQL = f"""
WITH v AS (
  SELECT c.franchisor_id, c.agency_id, l.caregiver_id, {WORKED} AS us,
         clock_in_actual_datetime IS NULL AS missed, {CANCELLED} AS cancelled
  FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id)
SELECT franchisor_id, agency_id, count(*)::BIGINT AS visits, count(DISTINCT caregiver_id)::BIGINT AS caregivers,
       {rnd("sum(us)", str(HOUR))}::DOUBLE AS hours, count(*) FILTER (WHERE missed)::BIGINT AS missed,
       count(*) FILTER (WHERE cancelled)::BIGINT AS cancelled
FROM v GROUP BY GROUPING SETS ((franchisor_id, agency_id), (franchisor_id))
"""

MONTHLY_AGENCY_TREND_SQL = f"""
WITH m AS (
  SELECT c.agency_id, date_trunc('month', start_datetime)::DATE AS month, count(*) AS visits,
         count(*) FILTER (WHERE {CLOCKED}) AS completed,
         count(*) FILTER (WHERE clock_in_actual_datetime IS NULL) AS missed,
         count(*) FILTER (WHERE {LATE}) AS late, count(*) FILTER (WHERE {CANCELLED}) AS cancelled
  FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id GROUP BY ALL)
SELECT m.agency_id, m.month, m.visits::BIGINT AS visits,
       {rnd("100 * m.completed", "m.visits")}::DOUBLE AS completion_rate_percent,
       {rnd("100 * m.missed", "m.visits")}::DOUBLE AS missed_rate_percent,
       {rnd("100 * m.late", "m.visits")}::DOUBLE AS late_rate_percent,
       {rnd("100 * m.cancelled", "m.visits")}::DOUBLE AS cancelled_rate_percent,
       {rnd("100 * (m.visits - p.visits)", "p.visits")}::DOUBLE AS visits_change_percent
FROM m LEFT JOIN m p ON p.agency_id = m.agency_id AND p.month = m.month - INTERVAL 1 MONTH
"""

SCHEDULED_VS_ACTUAL_SQL = f"""
WITH v AS (
  SELECT c.caregiver_id, c.agency_id, {US} AS a, {SCHED} AS s
  FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id
  WHERE {VALID} AND end_datetime > start_datetime)
SELECT caregiver_id, agency_id, count(*)::BIGINT AS visits, {rnd("sum(s)", str(HOUR))}::DOUBLE AS scheduled_hours,
       {rnd("sum(a)", str(HOUR))}::DOUBLE AS actual_hours,
       {rnd("sum(greatest(a - s, 0))", str(HOUR))}::DOUBLE AS excess_hours,
       count(*) FILTER (WHERE a > s)::BIGINT AS over_schedule_visits
FROM v GROUP BY caregiver_id, agency_id
ORDER BY excess_hours DESC
"""

CAREGIVER_TENURE_COHORTS_SQL = f"""
WITH v AS (
  SELECT year(c.onboarding_date)::INT AS cohort_year, c.caregiver_id,
         clock_in_actual_datetime IS NULL AS missed, {LATE} AS late, {CLOCKED} AS completed
  FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id)
SELECT cohort_year, count(DISTINCT caregiver_id)::BIGINT AS caregivers, count(*)::BIGINT AS visits,
       {rnd("100 * count(*) FILTER (WHERE missed)", "count(*)")}::DOUBLE AS missed_rate_percent,
       {rnd("100 * count(*) FILTER (WHERE late)", "count(*)")}::DOUBLE AS late_rate_percent,
       {rnd("100 * count(*) FILTER (WHERE completed)", "count(*)")}::DOUBLE AS completion_rate_percent
FROM v GROUP BY cohort_year
"""

DEACTIVATED_CAREGIVER_VISITS_SQL = """
SELECT c.caregiver_id, c.status, c.agency_id, count(*)::BIGINT AS clocked_visits,
       min(clock_in_actual_datetime) AS first_clock_in, max(clock_in_actual_datetime) AS last_clock_in
FROM caregivers c JOIN carelogs l ON c.caregiver_id = l.caregiver_id
WHERE NOT coalesce(lower(trim(c.status)) = 'active', false) AND clock_in_actual_datetime IS NOT NULL
GROUP BY c.caregiver_id, c.status, c.agency_id
"""

AGENCY_ATTRIBUTION_MISMATCH_SQL = """
SELECT c.agency_id AS caregiver_agency_id, l.agency_id AS visit_agency_id, count(*)::BIGINT AS visits,
       count(DISTINCT l.caregiver_id)::BIGINT AS caregivers,
       count(*) FILTER (WHERE l.franchisor_id <> c.franchisor_id)::BIGINT AS franchisor_differs
FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id
WHERE c.agency_id <> l.agency_id
GROUP BY ALL
"""

CAREGIVER_SCORECARD_SQL = f"""
WITH v AS (
  SELECT l.caregiver_id, count(*) AS visits, count(*) FILTER (WHERE {CLOCKED}) AS completed,
         count(*) FILTER (WHERE clock_in_actual_datetime IS NULL) + count(*) FILTER (WHERE {LATE})
           + count(*) FILTER (WHERE {CANCELLED}) AS issues,
         count(*) FILTER (WHERE {VALID}) AS valid, sum({US}) FILTER (WHERE {VALID}) AS valid_us,
         count(*) FILTER (WHERE {DOCUMENTED}) AS documented, sum(coalesce(length(documentation), 0)) AS len_sum
  FROM carelogs l GROUP BY l.caregiver_id),
w AS (
  SELECT caregiver_id, date_trunc('week', start_datetime) AS wk, sum({WORKED}) AS us
  FROM carelogs GROUP BY ALL),
o AS (
  SELECT caregiver_id, count(*) FILTER (WHERE us > 40 * {HOUR}) AS ot_weeks,
         coalesce(sum(us - 40 * {HOUR}) FILTER (WHERE us > 40 * {HOUR}), 0) AS ot_us
  FROM w GROUP BY caregiver_id)
SELECT c.caregiver_id, c.agency_id, v.visits::BIGINT AS total_visits,
       {rnd("100 * v.completed", "v.visits")}::DOUBLE AS completion_rate_percent,
       {rnd("100 * v.issues", "v.visits")}::DOUBLE AS reliability_issue_rate_percent,
       CASE WHEN v.valid > 0 THEN {rnd("v.valid_us", "v.valid * 60000000")} END::DOUBLE AS avg_actual_duration_minutes,
       CASE WHEN 100 * documented >= 80 * visits AND len_sum >= 100 * visits THEN 'Consistently Detailed'
            WHEN 100 * documented >= 80 * visits THEN 'Consistent'
            WHEN len_sum >= 100 * visits THEN 'Detailed When Present'
            ELSE 'Needs Improvement' END AS documentation_quality_category,
       o.ot_weeks::BIGINT AS weeks_with_overtime, {rnd("o.ot_us", str(HOUR))}::DOUBLE AS total_overtime_hours
FROM caregivers c JOIN v ON v.caregiver_id = c.caregiver_id JOIN o ON o.caregiver_id = c.caregiver_id
"""
