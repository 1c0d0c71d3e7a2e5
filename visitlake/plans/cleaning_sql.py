"""Independent DuckDB formulations of the cleaning, check and deduplication queries.

The parsing rules are written a second way here (regular-expression groups
and ``make_timestamp`` under ``TRY``) to test the Spark projections, which
take fields by position. Views ``caregivers``, ``carelogs``,
``caregivers_csv`` and ``carelogs_csv`` are expected.
"""

from __future__ import annotations

from visitlake.schema import CAREGIVERS, CARELOGS, TableSpec

TS = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"
INT = r"^\s*([+-]?[0-9]+)"


def _g(c: str, i: int) -> str:
    return f"regexp_extract({c}, '{TS}', {i})"


def missing_sql(c: str) -> str:
    return f"({c} IS NULL OR regexp_full_match({c}, '\\s*') OR {c} = 'None')"


def instant_sql(c: str) -> str:
    """UTC wall clock of a date or timestamp text; NULL when missing or invalid."""
    hour = f"coalesce(nullif({_g(c, 4)}, '')::INT, 0)"
    minute = f"coalesce(nullif({_g(c, 5)}, '')::INT, 0)"
    second = f"coalesce(nullif({_g(c, 6)}, '')::INT, 0)"
    millis = f"coalesce(nullif(rpad(left({_g(c, 7)}, 3), 3, '0'), '000')::INT, 0)"
    off = _g(c, 8)
    off_min = (
        f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({off}, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (substr({off}, 2, 2)::INT * 60 + substr({off}, 5, 2)::INT) END)"
    )
    local = (
        f"TRY(make_timestamp({_g(c, 1)}::BIGINT, {_g(c, 2)}::BIGINT, {_g(c, 3)}::BIGINT, {hour}, {minute}, {second}))"
    )
    return (
        f"(CASE WHEN {missing_sql(c)} OR NOT regexp_full_match({c}, '{TS}') THEN NULL"
        f" ELSE {local} + to_milliseconds({millis}) - to_minutes({off_min}) END)"
    )


def instant_bad_sql(c: str) -> str:
    return f"(NOT {missing_sql(c)} AND {instant_sql(c)} IS NULL)"


def int_sql(c: str, zero_missing: bool = False) -> str:
    absent = f"({c} IS NULL OR {c} = ''{' OR ' + c + ' = ' + chr(39) + '0' + chr(39) if zero_missing else ''})"
    return f"(CASE WHEN {absent} THEN NULL ELSE TRY_CAST(nullif(regexp_extract({c}, '{INT}', 1), '') AS INTEGER) END)"


def int_bad_sql(c: str, zero_missing: bool = False) -> str:
    absent = f"({c} IS NULL OR {c} = ''{' OR ' + c + ' = ' + chr(39) + '0' + chr(39) if zero_missing else ''})"
    return f"(NOT {absent} AND {int_sql(c, zero_missing)} IS NULL)"


def typed_sql(spec: TableSpec, c: str) -> str:
    rule = spec.rule(c)
    if rule == "pass":
        return c
    if rule == "text":
        return f"nullif({c}, '')"
    if rule == "sentinel":
        return f"(CASE WHEN {c} IN ('', 'None') THEN NULL ELSE {c} END)"
    if rule == "bool":
        return f"(CASE {c} WHEN 'True' THEN true WHEN 'False' THEN false END)"
    if rule == "date":
        return f"{instant_sql(c)}::DATE"
    if rule == "timestamp":
        return instant_sql(c)
    return int_sql(c, rule == "zero_id")


def blank_sql(spec: TableSpec) -> str:
    return f"regexp_full_match(concat_ws('', {', '.join(spec.header)}), '\\s*')"


def bad_integer_sql(spec: TableSpec) -> str:
    ints = spec.columns_with("int", "zero_id")
    return "(" + " OR ".join(int_bad_sql(c, spec.rule(c) == "zero_id") for c in ints) + ")"


def invalid_date_sql(spec: TableSpec) -> str:
    return "(" + " OR ".join(instant_bad_sql(c) for c in spec.columns_with("date", "timestamp")) + ")"


def kept_where(spec: TableSpec) -> str:
    cond = f"NOT {blank_sql(spec)} AND NOT {invalid_date_sql(spec)}"
    for c in spec.schedule:
        cond += f" AND {instant_sql(c)} IS NOT NULL"
    return cond


def clean_sql(spec: TableSpec, source: str) -> str:
    cols = ", ".join(f"{typed_sql(spec, c)} AS {c}" for c in spec.names)
    return (
        f"SELECT {cols}, {bad_integer_sql(spec)} AS bad_integer, source_file, record_no, exported_at "
        f"FROM {source} WHERE {kept_where(spec)}"
    )


CLEAN_CAREGIVERS_SQL = clean_sql(CAREGIVERS, "caregivers_csv")
CLEAN_CARELOGS_SQL = clean_sql(CARELOGS, "carelogs_csv")


def _first_missing(spec: TableSpec) -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in spec.header) + ")"


def _short(spec: TableSpec, source: str) -> str:
    n = " + ".join(f"({c} IS NULL)::INT" for c in spec.header)
    return (
        f"SELECT '{spec.name}' AS table_name, source_file, record_no, ({n})::INT AS missing_fields, "
        f"{_first_missing(spec)} AS first_missing FROM {source} WHERE ({n}) > 0"
    )


CSV_MALFORMED_ROWS_SQL = _short(CAREGIVERS, "caregivers_csv") + " UNION ALL " + _short(CARELOGS, "carelogs_csv")

CSV_SKIP_BLANK_ROWS_SQL = (
    f"SELECT 'caregivers' AS table_name, source_file, record_no FROM caregivers_csv WHERE {blank_sql(CAREGIVERS)}"
    f" UNION ALL SELECT 'carelogs', source_file, record_no FROM carelogs_csv WHERE {blank_sql(CARELOGS)}"
)


def _rejects(spec: TableSpec, source: str) -> str:
    dates = [c for c in spec.header if c in spec.columns_with("date", "timestamp")]
    sched = [c for c in spec.header if c in spec.schedule]
    bad_field = [f"CASE WHEN {instant_bad_sql(c)} THEN '{c}' END" for c in dates]
    bad_value = [f"CASE WHEN {instant_bad_sql(c)} THEN {c} END" for c in dates]
    gap_field = [f"CASE WHEN {instant_sql(c)} IS NULL THEN '{c}' END" for c in sched] or ["NULL"]
    gap_value = [f"CASE WHEN {instant_sql(c)} IS NULL THEN {c} END" for c in sched] or ["NULL"]
    invalid = invalid_date_sql(spec)
    return (
        f"SELECT '{spec.name}' AS table_name, source_file, record_no, "
        f"CASE WHEN {invalid} THEN coalesce({', '.join(bad_field)}) ELSE coalesce({', '.join(gap_field)}) END AS field, "
        f"CASE WHEN {invalid} THEN 'invalid_date' ELSE 'missing_schedule' END AS reason, "
        f"CASE WHEN {invalid} THEN coalesce({', '.join(bad_value)}) ELSE coalesce({', '.join(gap_value)}) END AS value "
        f"FROM {source} WHERE NOT {blank_sql(spec)} AND NOT ({kept_where(spec)})"
    )


REJECT_INVALID_ROWS_SQL = _rejects(CAREGIVERS, "caregivers_csv") + " UNION ALL " + _rejects(CARELOGS, "carelogs_csv")


def _not_null(spec: TableSpec, source: str) -> str:
    parts = [
        f"SELECT '{spec.name}' AS table_name, source_file, record_no, '{c}' AS column_name FROM ({clean_sql(spec, source)}) "
        f"WHERE {c} IS NULL"
        for c in spec.required
    ]
    return " UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = _not_null(CAREGIVERS, "caregivers_csv") + " UNION ALL " + _not_null(CARELOGS, "carelogs_csv")


def _domains(spec: TableSpec, source: str) -> str:
    parts = []
    for c, limit in spec.text_limits.items():
        parts.append(
            f"SELECT '{spec.name}' AS table_name, source_file, record_no, '{c}' AS column_name, 'too_long' AS problem, "
            f"{c} AS raw_value FROM {source} WHERE {kept_where(spec)} AND length(rtrim({c}, ' ')) > {limit}"
        )
    for c in spec.columns_with("int", "zero_id"):
        parts.append(
            f"SELECT '{spec.name}', source_file, record_no, '{c}', 'not_integer', {c} FROM {source} "
            f"WHERE {kept_where(spec)} AND {int_bad_sql(c, spec.rule(c) == 'zero_id')}"
        )
    return " UNION ALL ".join(parts)


CHECK_DOMAINS_SQL = _domains(CAREGIVERS, "caregivers_csv") + " UNION ALL " + _domains(CARELOGS, "carelogs_csv")

_CL_COLS = ", ".join(CARELOGS.names)
_CG_COLS = ", ".join(CAREGIVERS.names)

DEDUP_FIRST_WINS_SQL = f"""
SELECT {_CL_COLS}, source_file, record_no FROM ({CLEAN_CARELOGS_SQL})
QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY exported_at, source_file, record_no) = 1
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT {_CL_COLS} FROM ({DEDUP_FIRST_WINS_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM carelogs s WHERE s.carelog_id = d.carelog_id)
"""

NEW_CAREGIVERS = f"""
SELECT * FROM ({CLEAN_CAREGIVERS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM caregivers s WHERE s.profile_id = c.profile_id)
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY exported_at, source_file, record_no) = 1
"""

CHECK_UNIQUE_SQL = f"""
WITH h AS (
  SELECT caregiver_id, profile_id, false AS stored FROM ({NEW_CAREGIVERS})
  UNION ALL SELECT caregiver_id, profile_id, true FROM caregivers)
SELECT caregiver_id, count(*)::BIGINT AS holders, count(*) FILTER (WHERE stored)::BIGINT AS stored_holders,
       coalesce(list_sort(list(profile_id) FILTER (WHERE NOT stored)), []) AS new_profile_ids
FROM h WHERE caregiver_id IS NOT NULL GROUP BY caregiver_id HAVING count(*) >= 2
"""

CHECK_FOREIGN_KEY_SQL = f"""
WITH known AS (SELECT caregiver_id FROM caregivers UNION ALL SELECT caregiver_id FROM ({NEW_CAREGIVERS})),
cand AS (
  SELECT * FROM ({DEDUP_FIRST_WINS_SQL}) d
  WHERE NOT EXISTS (SELECT 1 FROM carelogs s WHERE s.carelog_id = d.carelog_id))
SELECT carelog_id, caregiver_id, agency_id, source_file, record_no FROM cand
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.caregiver_id = cand.caregiver_id)
"""


def _render(c: str, dtype: str) -> str:
    if dtype == "timestamp_ntz":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%g')"
    if dtype == "boolean":
        return f"CASE WHEN {c} THEN 'true' WHEN NOT {c} THEN 'false' END"
    return f"{c}::VARCHAR"


CAREGIVER_CHANGES_SQL = (
    f"WITH e AS (SELECT * FROM ({CLEAN_CAREGIVERS_SQL}) "
    f"QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY exported_at, source_file, record_no) = 1) "
    + " UNION ALL ".join(
        f"SELECT s.profile_id, '{c}' AS column_name, {_render('s.' + c, t.simpleString())} AS stored_value, "
        f"{_render('e.' + c, t.simpleString())} AS export_value FROM caregivers s JOIN e ON s.profile_id = e.profile_id "
        f"WHERE s.{c} IS DISTINCT FROM e.{c}"
        for c, t, _ in CAREGIVERS.columns
        if c != "profile_id"
    )
)

DOCUMENTATION_NORMALIZE_SQL = r"""
WITH t AS (
  SELECT carelog_id,
         trim(regexp_replace(replace(regexp_replace(documentation, '<[\p{L}/][^>]*>', ' ', 'g'), '&amp;', '&'),
                             '[\s\x{00A0}]+', ' ', 'g'), ' ') AS clean_text
  FROM carelogs WHERE documentation IS NOT NULL)
SELECT carelog_id, clean_text, length(clean_text)::INT AS clean_length FROM t
"""

DOCUMENTATION_REPEATED_WORDS_SQL = r"""
WITH w AS (
  SELECT carelog_id, documentation,
         list_filter(regexp_split_to_array(lower(documentation), '[^\p{L}\p{N}]+'), lambda x: x <> '') AS words
  FROM carelogs WHERE documentation IS NOT NULL),
r AS (SELECT *, list_filter(range(2, len(words) + 1), lambda i: words[i] = words[i - 1]) AS idx FROM w)
SELECT carelog_id, len(idx)::INT AS repeats, words[idx[1]] AS first_repeated,
       (documentation LIKE '%performed performed%' OR documentation LIKE '%completed completed%'
        OR documentation LIKE '%provided provided%') AS fixed_pattern
FROM r WHERE len(idx) > 0
"""

CAREGIVER_UPSERT_LATEST_SQL = f"""
WITH c AS (
  SELECT * FROM ({CLEAN_CAREGIVERS_SQL})
  WHERE NOT bad_integer AND {' AND '.join(f"{c} IS NOT NULL AND {c} <> ''" for c in CAREGIVERS.required)}),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY exported_at DESC, source_file DESC,
                                                             record_no DESC) = 1),
ok AS (
  SELECT * FROM t
  WHERE NOT EXISTS (SELECT 1 FROM caregivers s WHERE s.caregiver_id = t.caregiver_id AND s.profile_id <> t.profile_id)
    AND (SELECT count(*) FROM t t2 WHERE t2.caregiver_id = t.caregiver_id) = 1)
SELECT {_CG_COLS} FROM caregivers s WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.profile_id = s.profile_id)
UNION ALL SELECT {_CG_COLS} FROM ok
"""

CARELOG_UPSERT_LATEST_SQL = f"""
WITH c AS (
  SELECT * FROM ({CLEAN_CARELOGS_SQL}) x
  WHERE NOT bad_integer AND EXISTS (SELECT 1 FROM caregivers g WHERE g.caregiver_id = x.caregiver_id)),
t AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY carelog_id ORDER BY exported_at DESC, source_file DESC,
                                                             record_no DESC) = 1)
SELECT {_CL_COLS} FROM carelogs s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.carelog_id = s.carelog_id)
UNION ALL SELECT {_CL_COLS} FROM t
"""
