"""Parsing rules that turn export text into typed values.

Each rule is a pure column expression, so a whole export is typed in one
projection inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date, optionally followed by 'T' or a space and HH:MM[:SS[.fraction]],
# optionally followed by 'Z' or a +HH:MM / -HH:MM offset.
TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::([0-5]\d)(?:\.(\d+))?)?(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?)?\z"
)

# Leading whitespace, optional sign and digits; anything after them is ignored.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)"

BLANK_PATTERN = r"^\s*$"


def is_blank_text(c: Column) -> Column:
    """NULL, empty or whitespace only."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def sentinel_to_null(c: Column) -> Column:
    """'' and exactly 'None' become NULL."""
    return F.when(~c.isin("", "None"), c)


def parse_bool(c: Column, lenient: bool = False) -> Column:
    """Exactly 'True' / 'False' (any case when lenient); anything else is NULL."""
    v = F.lower(c) if lenient else c
    t, f = ("true", "false") if lenient else ("True", "False")
    return F.when(v == t, F.lit(True)).when(v == f, F.lit(False))


def parse_int(c: Column, zero_means_missing: bool = False) -> tuple[Column, Column]:
    """(value, invalid) of the leading-integer rule.

    NULL and '' give NULL and are valid; for ``zero_means_missing`` so is the
    exact text '0'. Otherwise the leading optional sign and digits are read;
    no digits, or a value outside 32 bits, gives NULL and ``invalid`` true.
    """
    absent = c.isNull() | (c == "")
    if zero_means_missing:
        absent = absent | (c == "0")
    digits = F.regexp_extract(c, INTEGER_PATTERN, 1)
    value = F.when(digits != "", digits).try_cast("int")
    invalid = F.when(absent, F.lit(False)).otherwise(value.isNull())
    return F.when(~absent, value), invalid


def day_first_as_iso(c: Column) -> Column:
    """``DD/MM/YYYY HH:MM`` as ``YYYY-MM-DD HH:MM``; any other text unchanged."""
    iso = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.concat(F.substring(c, 1, 2), F.substring(c, 11, 6)))
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z"), iso).otherwise(c)


def from_local(wall_clock: Column, zone: str) -> Column:
    """UTC time of a wall-clock time in ``zone``.

    A time that a clock change skips or repeats takes the offset in force
    before the change.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), wall_clock)


def instant_parts(c: Column) -> dict[str, Column]:
    """First stage of instant parsing: shape check, text without offset, offset minutes.

    Kept as separate columns of their own projection so the second stage
    reads each part instead of repeating its expression.
    """
    missing = is_blank_text(c) | (c == "None")
    n = F.length(c)
    has_offset = (n > 16) & F.substring(c, -6, 1).isin("+", "-")
    has_zulu = F.substring(c, -1, 1) == "Z"
    core = F.when(has_offset, c.substr(F.lit(1), n - 6)).when(has_zulu, c.substr(F.lit(1), n - 1)).otherwise(c)
    off_sign = F.when(F.substring(c, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_minutes = F.when(
        has_offset,
        off_sign * (F.substring(c, -5, 2).try_cast("int") * 60 + F.substring(c, -2, 2).try_cast("int")),
    ).otherwise(F.lit(0))
    return {
        "missing": missing,
        "ok": ~missing & c.rlike(TIMESTAMP_PATTERN),
        "core": core,
        "offset": off_minutes,
    }


def instant_from_parts(ok: Column, core: Column, offset: Column) -> Column:
    """Second stage: UTC wall clock from the parts; NULL unless ``ok`` and a real date."""
    m = F.length(core)
    hour = F.when(m >= 16, core.substr(12, 2)).otherwise(F.lit("0")).try_cast("int")
    minute = F.when(m >= 16, core.substr(15, 2)).otherwise(F.lit("0")).try_cast("int")
    second = F.when(m >= 19, core.substr(18, 2)).otherwise(F.lit("00"))
    millis = F.rpad(F.when(m >= 21, core.substr(21, 3)).otherwise(F.lit("")), 3, "0")
    secs = F.concat(second, F.lit("."), millis).try_cast("decimal(8,3)")
    local = F.try_make_timestamp_ntz(
        years=core.substr(1, 4).try_cast("int"),
        months=core.substr(6, 2).try_cast("int"),
        days=core.substr(9, 2).try_cast("int"),
        hours=hour,
        mins=minute,
        secs=secs,
    )
    return F.when(ok, local - F.make_dt_interval(mins=offset))


def parse_instant(c: Column) -> tuple[Column, Column]:
    """(utc_wall_clock, invalid) of a date or timestamp text, as one expression.

    NULL, whitespace-only text and exactly 'None' give NULL and are valid.
    Valid text is converted to UTC wall-clock time truncated to milliseconds;
    text without an offset is taken as UTC. Impossible dates and any other
    shape are invalid. Whole tables are typed with the staged form in
    ``visitlake.plans.cleaning.typed_export``.
    """
    parts = instant_parts(c)
    parsed = instant_from_parts(parts["ok"], parts["core"], parts["offset"])
    invalid = F.when(parts["missing"], F.lit(False)).otherwise(parsed.isNull())
    return parsed, invalid


def parse_date(c: Column) -> tuple[Column, Column]:
    """(utc_date, invalid): the UTC calendar date of the parsed instant."""
    ts, invalid = parse_instant(c)
    return F.to_date(ts), invalid
