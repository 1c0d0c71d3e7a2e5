"""Brute-force DuckDB formulations of the timeline queries, used to test the Spark plans.

These compare every pair of a caregiver's visits and use whole-caregiver
windows: simple and obviously right on test data, which is exactly what the
bucketed Spark plans avoid at scale.
"""

from __future__ import annotations

VALID = (
    "clock_in_actual_datetime IS NOT NULL AND clock_out_actual_datetime IS NOT NULL"
    " AND clock_in_actual_datetime < clock_out_actual_datetime"
)
NOT_CANCELLED = "(status IS NULL OR status NOT IN (0, -1))"

SHIFT_SESSIONS_SQL = f"""
WITH v AS (
  SELECT caregiver_id, carelog_id, clock_in_actual_datetime AS s, clock_out_actual_datetime AS e,
         epoch_us(clock_out_actual_datetime) - epoch_us(clock_in_actual_datetime) AS us
  FROM carelogs WHERE {VALID}),
w AS (
  SELECT *, max(e) OVER (PARTITION BY caregiver_id ORDER BY s, carelog_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM v),
x AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR s > prev + INTERVAL 60 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY caregiver_id ORDER BY s, carelog_id ROWS UNBOUNDED PRECEDING) AS g FROM w)
SELECT caregiver_id, min(s) AS shift_start, max(e) AS shift_end, count(*)::BIGINT AS visits,
       sum(us)::DOUBLE / 60000000.0 AS worked_minutes,
       (epoch_us(max(e)) - epoch_us(min(s)))::DOUBLE / 60000000.0 AS span_minutes
FROM x GROUP BY caregiver_id, g
"""

ON_TIME_STREAKS_SQL = f"""
WITH v AS (
  SELECT caregiver_id, carelog_id, start_datetime,
         coalesce(clock_in_actual_datetime <= start_datetime + INTERVAL 30 MINUTE, false) AS on_time
  FROM carelogs WHERE {NOT_CANCELLED}),
r AS (
  SELECT *, sum(CASE WHEN on_time THEN 0 ELSE 1 END)
              OVER (PARTITION BY caregiver_id ORDER BY start_datetime, carelog_id ROWS UNBOUNDED PRECEDING) AS run_no
  FROM v),
g AS (
  SELECT caregiver_id, run_no, count(*) AS n, count(*) FILTER (WHERE on_time) AS len,
         min(start_datetime) FILTER (WHERE on_time) AS st
  FROM r GROUP BY caregiver_id, run_no)
SELECT caregiver_id, sum(n)::BIGINT AS visits, max(len)::BIGINT AS longest_streak,
       arg_max(len, run_no)::BIGINT AS current_streak,
       first(st ORDER BY len DESC, run_no) FILTER (WHERE len > 0) AS longest_streak_start
FROM g GROUP BY caregiver_id
"""

SCHEDULE_CONFLICTS_SQL = f"""
WITH iv AS (
  SELECT caregiver_id, carelog_id, start_datetime AS s, end_datetime AS e FROM carelogs
  WHERE {NOT_CANCELLED} AND end_datetime > start_datetime),
p AS (
  SELECT a.caregiver_id, a.carelog_id AS x, b.carelog_id AS y FROM iv a JOIN iv b
    ON a.caregiver_id = b.caregiver_id AND a.carelog_id < b.carelog_id AND a.s < b.e AND b.s < a.e),
pc AS (SELECT caregiver_id, count(*) AS pairs FROM p GROUP BY caregiver_id),
vc AS (SELECT caregiver_id, count(DISTINCT id) AS v
       FROM (SELECT caregiver_id, x AS id FROM p UNION ALL SELECT caregiver_id, y FROM p) GROUP BY caregiver_id),
ev AS (SELECT caregiver_id, s AS t, 1 AS kind, 1 AS d, carelog_id FROM iv
       UNION ALL SELECT caregiver_id, e, 0, -1, carelog_id FROM iv),
mc AS (SELECT caregiver_id, max(run) AS m FROM (
         SELECT caregiver_id, sum(d) OVER (PARTITION BY caregiver_id ORDER BY t, kind, carelog_id
                                           ROWS UNBOUNDED PRECEDING) AS run FROM ev) GROUP BY caregiver_id)
SELECT pc.caregiver_id, pc.pairs::BIGINT AS conflicting_pairs, vc.v::BIGINT AS conflicting_visits,
       mc.m::BIGINT AS max_concurrent
FROM pc JOIN vc USING (caregiver_id) JOIN mc USING (caregiver_id)
"""

OVERLAPPING_CLOCKED_VISITS_SQL = f"""
WITH v AS (
  SELECT caregiver_id, carelog_id, clock_in_actual_datetime AS s, clock_out_actual_datetime AS e
  FROM carelogs WHERE {VALID})
SELECT a.caregiver_id, a.carelog_id AS first_carelog_id, b.carelog_id AS second_carelog_id,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s)))::DOUBLE / 60000000.0 AS overlap_minutes
FROM v a JOIN v b ON a.caregiver_id = b.caregiver_id AND a.carelog_id < b.carelog_id
  AND a.s < b.e AND b.s < a.e
"""

# The median here is the exact lower median; the Spark job's bounded-memory
# sketch returns that same value while a caregiver has fewer gaps than its
# accuracy parameter.
CAREGIVER_TRAVEL_GAPS_SQL = f"""
WITH v AS (
  SELECT caregiver_id, carelog_id, clock_in_actual_datetime AS s, clock_out_actual_datetime AS e FROM carelogs
  WHERE {VALID}),
g AS (
  SELECT caregiver_id, epoch_us(lead(s) OVER (PARTITION BY caregiver_id ORDER BY s, carelog_id)) - epoch_us(e) AS gap
  FROM v)
SELECT caregiver_id, count(*)::BIGINT AS transitions, count(*) FILTER (WHERE gap < 0)::BIGINT AS overlapping,
       count(*) FILTER (WHERE gap >= 0 AND gap < 15 * 60000000::BIGINT)::BIGINT AS tight,
       (sign(sum(gap)) * ((200 * abs(sum(gap))::HUGEINT + count(*) * 60000000::HUGEINT)
         // (2 * count(*) * 60000000::HUGEINT)) / 100)::DOUBLE AS mean_gap_minutes,
       quantile_disc(gap, 0.5)::DOUBLE / 60000000 AS median_gap_minutes
FROM g WHERE gap IS NOT NULL GROUP BY caregiver_id
"""
