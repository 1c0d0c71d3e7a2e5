"""Brute-force DuckDB formulations of the identity and lineage queries (recursive SQL)."""

from __future__ import annotations

IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT profile_id, 'e:' || lower(trim(email, ' \t\n\r')) AS key FROM caregivers
  WHERE email IS NOT NULL AND lower(trim(email, ' \t\n\r')) NOT IN ('', 'none')
  UNION
  SELECT profile_id, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM caregivers
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
pairs AS (SELECT a.profile_id AS x, b.profile_id AS y FROM links a JOIN links b USING (key)),
r(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM r JOIN pairs p ON r.y = p.x)
SELECT x AS profile_id, min(y) AS cluster_id, count(DISTINCT y)::BIGINT AS cluster_size
FROM r GROUP BY x HAVING count(DISTINCT y) >= 2
"""

SPLIT_CHAIN_ROOTS_SQL = """
WITH RECURSIVE w(start, cur, depth, path) AS (
  SELECT carelog_id, carelog_id, 0, [carelog_id] FROM carelogs WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT w.start, l.parent_id, w.depth + 1, list_append(w.path, l.parent_id)
  FROM w JOIN carelogs l ON l.carelog_id = w.cur
  WHERE l.parent_id IS NOT NULL AND l.parent_id IN (SELECT carelog_id FROM carelogs)
    AND NOT list_contains(w.path, l.parent_id)),
last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path
  FROM w GROUP BY start)
SELECT last.start AS carelog_id,
       CASE WHEN l.parent_id IS NULL OR l.parent_id NOT IN (SELECT carelog_id FROM carelogs) THEN last.cur
            ELSE list_min(list_slice(last.path, list_position(last.path, l.parent_id), len(last.path))) END AS root_id,
       last.depth::INT AS depth,
       CASE WHEN l.parent_id IS NULL THEN 'root'
            WHEN l.parent_id NOT IN (SELECT carelog_id FROM carelogs) THEN 'dangling'
            ELSE 'cycle' END AS ended
FROM last JOIN carelogs l ON l.carelog_id = last.cur
"""
