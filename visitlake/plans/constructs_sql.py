"""DuckDB formulations of the building-block and rule-profile queries."""

from __future__ import annotations

from visitlake.plans.cleaning_sql import blank_sql, instant_bad_sql, instant_sql, int_bad_sql, int_sql
from visitlake.plans.reports_sql import CLOCKED, US, VALID, rnd
from visitlake.schema import CAREGIVERS, CARELOGS

MIN = 60_000_000
HOUR = 3_600_000_000
SCHED = "(epoch_us(end_datetime) - epoch_us(start_datetime))"
LATE = "coalesce(clock_in_actual_datetime > start_datetime + INTERVAL 30 MINUTE, false)"
CANCELLED = "coalesce(status IN (0, -1), false)"
FIXED = (
    "(documentation LIKE '%performed performed%' OR documentation LIKE '%completed completed%'"
    " OR documentation LIKE '%provided provided%')"
)

PROJECT_CTE_SQL = f"""
WITH s AS (SELECT carelog_id, {US}::DOUBLE / {MIN} AS actual_minutes FROM carelogs WHERE {VALID})
SELECT carelog_id, actual_minutes,
       CASE WHEN actual_minutes < 60 THEN 'under 1h' WHEN actual_minutes <= 240 THEN '1h to 4h' ELSE 'over 4h' END
         AS duration_band
FROM s
"""
FILTER_NULL_SQL = "SELECT carelog_id, caregiver_id, start_datetime FROM carelogs WHERE clock_in_actual_datetime IS NULL"
FILTER_COMPARE_SQL = (
    f"SELECT carelog_id, caregiver_id FROM carelogs "
    f"WHERE clock_in_actual_datetime < clock_out_actual_datetime AND {US} > {SCHED}"
)
FILTER_IN_SQL = "SELECT carelog_id, status FROM carelogs WHERE status IN (0, -1)"
FILTER_BETWEEN_SQL = "SELECT carelog_id, start_datetime FROM carelogs WHERE hour(start_datetime) BETWEEN 6 AND 11"
FILTER_LIKE_SQL = f"SELECT carelog_id, documentation FROM carelogs WHERE {FIXED}"
CASE_SEARCHED_SQL = f"""
SELECT carelog_id, CASE WHEN NOT {CLOCKED} THEN 'missing'
                        WHEN clock_in_actual_datetime >= clock_out_actual_datetime THEN 'inconsistent'
                        ELSE 'valid' END AS clock_class
FROM carelogs
"""
CASE_SIMPLE_SQL = """
SELECT status, CASE status WHEN 0 THEN 'cancelled' WHEN -1 THEN 'cancelled' WHEN 1 THEN 'scheduled'
                           WHEN 2 THEN 'completed' WHEN 3 THEN 'in review' END AS status_label,
       count(*)::BIGINT AS visits
FROM carelogs GROUP BY ALL
"""
JOIN_INNER_SQL = """
SELECT l.caregiver_id, l.carelog_id, c.first_name || ' ' || c.last_name AS caregiver_name, c.agency_id
FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id
"""
JOIN_LEFT_SQL = """
WITH a AS (SELECT agency_id, count(*) AS caregivers FROM caregivers GROUP BY agency_id),
v AS (SELECT c.agency_id, count(*) AS visits FROM carelogs l JOIN caregivers c ON c.caregiver_id = l.caregiver_id
      GROUP BY c.agency_id)
SELECT a.agency_id, a.caregivers::BIGINT AS caregivers, coalesce(v.visits, 0)::BIGINT AS visits
FROM a LEFT JOIN v ON a.agency_id = v.agency_id
"""
JOIN_CROSS_STATS_SQL = f"""
WITH v AS (SELECT carelog_id, {US} AS us FROM carelogs WHERE {VALID}),
s AS (SELECT sum(us) AS total, count(*) AS n FROM v)
SELECT carelog_id, {rnd("us", str(MIN))}::DOUBLE AS actual_duration_minutes,
       {rnd("s.total", f"s.n * {MIN}")}::DOUBLE AS system_avg_duration
FROM v CROSS JOIN s
"""
SCALAR_SUBQUERY_SQL = f"""
SELECT status, count(*)::BIGINT AS visits,
       {rnd("100 * count(*)", "(SELECT count(*) FROM carelogs)")}::DOUBLE AS percentage_of_total_visits
FROM carelogs GROUP BY status
"""
AGG_GROUP_COUNT_SQL = "SELECT agency_id, status, count(*)::BIGINT AS visits FROM carelogs GROUP BY ALL"
AGG_COUNT_IF_SQL = f"""
SELECT caregiver_id, count(*) FILTER (WHERE {CLOCKED})::BIGINT AS clocked,
       count(*) FILTER (WHERE clock_in_actual_datetime IS NULL)::BIGINT AS missed
FROM carelogs GROUP BY caregiver_id
"""
AGG_SUM_IF_SQL = f"""
SELECT caregiver_id, {rnd(f"sum(CASE WHEN {CLOCKED} THEN {US} ELSE 0 END)", str(HOUR))}::DOUBLE AS hours
FROM carelogs GROUP BY caregiver_id
"""
AGG_AVG_SQL = f"""
SELECT caregiver_id, {rnd("sum(coalesce(length(documentation), 0))", "count(*)")}::DOUBLE AS avg_note_length,
       {rnd(f"sum({US}) FILTER (WHERE {VALID})", f"count(*) FILTER (WHERE {VALID}) * {MIN}")}::DOUBLE
         AS avg_valid_minutes
FROM carelogs GROUP BY caregiver_id
"""
AGG_MAX_SQL = "SELECT caregiver_id, max(clock_out_actual_datetime) AS last_clock_out FROM carelogs GROUP BY caregiver_id"
AGG_COUNT_DISTINCT_SQL = (
    "SELECT agency_id, count(DISTINCT caregiver_id)::BIGINT AS caregivers FROM carelogs GROUP BY agency_id"
)
AGG_PERCENTILE_CONT_SQL = f"""
WITH v AS (SELECT {US} AS us FROM carelogs WHERE {VALID})
SELECT count(*)::BIGINT AS valid_visits, quantile_cont(us, 0.1) / {MIN} AS p10, quantile_cont(us, 0.5) / {MIN} AS p50,
       quantile_cont(us, 0.9) / {MIN} AS p90
FROM v
"""
AGG_GLOBAL_SQL = f"""
SELECT count(*)::BIGINT AS visits, count(*) FILTER (WHERE {CLOCKED})::BIGINT AS clocked,
       count(DISTINCT caregiver_id)::BIGINT AS caregivers
FROM carelogs
"""
AGG_HAVING_SQL = f"""
SELECT caregiver_id, count(*) FILTER (WHERE {CANCELLED})::BIGINT AS cancellations
FROM carelogs GROUP BY caregiver_id HAVING count(*) FILTER (WHERE {CANCELLED}) > 0
"""
AGG_GROUP_BY_EXPR_SQL = (
    "SELECT date_trunc('week', start_datetime) AS week_start, count(*)::BIGINT AS visits FROM carelogs GROUP BY 1"
)
AGG_TWO_LEVEL_SQL = """
WITH w AS (SELECT caregiver_id, date_trunc('week', start_datetime) AS w, count(*) AS n FROM carelogs GROUP BY ALL)
SELECT caregiver_id, count(*)::BIGINT AS weeks, max(n)::BIGINT AS max_weekly_visits FROM w GROUP BY caregiver_id
"""
SORT_MULTI_KEY_SQL = (
    "SELECT caregiver_id, count(*)::BIGINT AS visits FROM carelogs GROUP BY caregiver_id ORDER BY visits DESC, caregiver_id"
)
UNION_ALL_SQL = """
SELECT carelog_id, 'clock_in' AS event, clock_in_actual_datetime AS at FROM carelogs
WHERE clock_in_actual_datetime IS NOT NULL
UNION ALL
SELECT carelog_id, 'clock_out', clock_out_actual_datetime FROM carelogs WHERE clock_out_actual_datetime IS NOT NULL
"""
FN_CONCAT_SQL = "SELECT caregiver_id, first_name || ' ' || last_name AS caregiver_name FROM caregivers"
FN_LENGTH_SQL = "SELECT carelog_id, length(documentation)::INT AS note_length FROM carelogs"
FN_TRIM_SQL = "SELECT carelog_id, length(trim(documentation, ' '))::INT AS trimmed_length FROM carelogs"
FN_ELAPSED_SQL = f"SELECT carelog_id, {US}::DOUBLE / {MIN} AS minutes, {US}::DOUBLE / {HOUR} AS hours FROM carelogs"
FN_INTERVAL_ADD_SQL = "SELECT carelog_id, start_datetime + INTERVAL 30 MINUTE AS late_after FROM carelogs"
FN_WEEK_START_SQL = "SELECT carelog_id, date_trunc('week', start_datetime) AS week_start FROM carelogs"
FN_DAY_OF_WEEK_SQL = "SELECT carelog_id, dayofweek(start_datetime)::INT AS day_of_week FROM carelogs"
FN_HOUR_SQL = "SELECT carelog_id, hour(start_datetime)::INT AS hour FROM carelogs"
FN_ROUND_SQL = f"SELECT carelog_id, {rnd(US, str(MIN))}::DOUBLE AS actual_minutes FROM carelogs"
FN_ARITHMETIC_SQL = f"""
SELECT caregiver_id,
       (count(*) FILTER (WHERE clock_in_actual_datetime IS NULL) + count(*) FILTER (WHERE {LATE})
        + count(*) FILTER (WHERE {CANCELLED}))::BIGINT AS issues,
       {rnd(f"100 * count(*) FILTER (WHERE {CLOCKED})", "count(*)")}::DOUBLE AS completion_rate_percent
FROM carelogs GROUP BY caregiver_id
"""

TABLE_SCAN_SQL = "SELECT * FROM carelogs"

# ------------------------------------------------------------- rule profiles

_EXPORTS = [(CAREGIVERS, "caregivers_csv"), (CARELOGS, "carelogs_csv")]


def _union(parts: list[str]) -> str:
    return " UNION ALL ".join(parts)


CLEAN_EMPTY_TO_NULL_SQL = _union(
    [
        f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS records, "
        f"count(*) FILTER (WHERE {c} = '')::BIGINT AS emptied, count(*) FILTER (WHERE {c} = ' ')::BIGINT AS kept_space, "
        f"count(*) FILTER (WHERE {c} = 'None')::BIGINT AS kept_none FROM {t}"
        for s, t in _EXPORTS
        for c in s.columns_with("text")
    ]
)

CLEAN_SENTINEL_TO_NULL_SQL = _union(
    [
        f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS records, "
        f"count(*) FILTER (WHERE {c} = '')::BIGINT AS empty, count(*) FILTER (WHERE {c} = 'None')::BIGINT AS none, "
        f"count(*) FILTER (WHERE {c} NOT IN ('', 'None'))::BIGINT AS kept FROM {t}"
        for s, t in _EXPORTS
        for c in s.columns_with("sentinel")
    ]
)

CLEAN_BOOLEAN_SQL = _union(
    [
        f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
        f"CASE {c} WHEN 'True' THEN 'true' WHEN 'False' THEN 'false' END AS value, false AS invalid, "
        f"count(*)::BIGINT AS records FROM {t} GROUP BY {c}"
        for s, t in _EXPORTS
        for c in s.columns_with("bool")
    ]
)


def _ints(rule: str) -> str:
    return _union(
        [
            f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, {c} AS raw_value, "
            f"{int_sql(c, rule == 'zero_id')}::VARCHAR AS value, {int_bad_sql(c, rule == 'zero_id')} AS invalid, "
            f"count(*)::BIGINT AS records FROM {t} GROUP BY {c}"
            for s, t in _EXPORTS
            for c in s.columns_with(rule)
        ]
    )


CLEAN_INTEGER_SQL = _ints("int")
CLEAN_ZERO_ID_SQL = _ints("zero_id")


def _instants(rules: tuple[str, ...]) -> str:
    parts = []
    for s, t in _EXPORTS:
        for c in s.columns_with(*rules):
            v = instant_sql(c)
            bad = instant_bad_sql(c)
            parts.append(
                f"SELECT '{s.name}' AS table_name, '{c}' AS column_name, regexp_replace({c}, '[0-9]', '9', 'g') AS shape, "
                f"count(*)::BIGINT AS records, count(*) FILTER (WHERE {v} IS NULL AND NOT {bad})::BIGINT AS missing, "
                f"count(*) FILTER (WHERE {v} IS NOT NULL)::BIGINT AS valid, count(*) FILTER (WHERE {bad})::BIGINT AS invalid, "
                f"count(*) FILTER (WHERE {v} IS NOT NULL AND {v}::DATE <> TRY(strptime(left({c}, 10), '%Y-%m-%d'))::DATE)"
                f"::BIGINT AS date_shifted, "
                f"count(*) FILTER (WHERE {v} IS NOT NULL AND regexp_matches({c}, '\\.\\d{{4,}}'))::BIGINT AS fraction_cut "
                f"FROM {t} GROUP BY 3"
            )
    return _union(parts)


CLEAN_TIMESTAMP_SQL = _instants(("date", "timestamp"))
CLEAN_UTC_DATE_SQL = _instants(("date",))
CLEAN_UTC_TIMESTAMP_SQL = _instants(("timestamp",))

REQUIRE_FIELDS_SQL = f"""
SELECT source_file, record_no, start_datetime, end_datetime FROM carelogs_csv
WHERE NOT {blank_sql(CARELOGS)}
  AND NOT ({" OR ".join(instant_bad_sql(c) for c in CARELOGS.columns_with("timestamp"))})
  AND ({instant_sql("start_datetime")} IS NULL OR {instant_sql("end_datetime")} IS NULL)
"""
