"""Table specifications of the caregivers and carelogs tables.

Each spec lists the typed columns in stored order, the export header order of
the raw CSV files, the cleaning rule of every column, the required (NOT NULL)
columns, the primary key and the text length limits of the target tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Cleaning rules by column:
#   "pass"      -- required id or status text, copied unchanged ('' kept)
#   "text"      -- optional text, '' becomes NULL
#   "sentinel"  -- optional text, '' and exactly 'None' become NULL
#   "bool"      -- 'True' / 'False' (any case in lenient mode)
#   "date"      -- optional date, the UTC calendar date of the parsed instant
#   "timestamp" -- optional instant, UTC wall clock truncated to milliseconds
#   "int"       -- leading integer; invalid text is flagged
#   "zero_id"   -- like "int", but the exact text '0' means missing

EXPORT_META = ["source_file", "record_no", "exported_at"]


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: list[tuple[str, T.DataType, str]]
    header: list[str]
    required: list[str]
    text_limits: dict[str, int] = field(default_factory=dict)
    schedule: list[str] = field(default_factory=list)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t, _ in self.columns])

    @property
    def names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    def rule(self, column: str) -> str:
        return {c: r for c, _, r in self.columns}[column]

    def columns_with(self, *rules: str) -> list[str]:
        """Columns with one of the given rules, in export header order."""
        wanted = {c for c, _, r in self.columns if r in rules}
        return [c for c in self.header if c in wanted]


S = T.StringType()

CAREGIVERS = TableSpec(
    name="caregivers",
    key="profile_id",
    columns=[
        ("profile_id", S, "pass"),
        ("franchisor_id", S, "pass"),
        ("agency_id", S, "pass"),
        ("subdomain", S, "text"),
        ("caregiver_id", S, "pass"),
        ("external_id", S, "text"),
        ("first_name", S, "text"),
        ("last_name", S, "text"),
        ("email", S, "text"),
        ("phone_number", S, "text"),
        ("gender", S, "text"),
        ("applicant", T.BooleanType(), "bool"),
        ("birthday_date", T.DateType(), "date"),
        ("onboarding_date", T.TimestampNTZType(), "timestamp"),
        ("location_name", S, "sentinel"),
        ("locations_id", T.IntegerType(), "zero_id"),
        ("applicant_status", S, "text"),
        ("status", S, "pass"),
    ],
    # Column order of the caregiver CSV export.
    header=[
        "franchisor_id", "agency_id", "subdomain", "profile_id", "caregiver_id",
        "external_id", "first_name", "last_name", "email", "phone_number", "gender",
        "applicant", "birthday_date", "onboarding_date", "location_name",
        "locations_id", "applicant_status", "status",
    ],
    required=["franchisor_id", "agency_id", "profile_id", "caregiver_id"],
    # VARCHAR lengths of the target table: gender and status 50, other text 255.
    text_limits={
        "franchisor_id": 255, "agency_id": 255, "subdomain": 255, "profile_id": 255,
        "caregiver_id": 255, "external_id": 255, "first_name": 255, "last_name": 255,
        "email": 255, "phone_number": 255, "gender": 50, "location_name": 255,
        "applicant_status": 255, "status": 50,
    },
)

CARELOGS = TableSpec(
    name="carelogs",
    key="carelog_id",
    columns=[
        ("carelog_id", S, "pass"),
        ("franchisor_id", S, "pass"),
        ("agency_id", S, "pass"),
        ("caregiver_id", S, "pass"),
        ("parent_id", S, "text"),
        ("start_datetime", T.TimestampNTZType(), "timestamp"),
        ("end_datetime", T.TimestampNTZType(), "timestamp"),
        ("clock_in_actual_datetime", T.TimestampNTZType(), "timestamp"),
        ("clock_out_actual_datetime", T.TimestampNTZType(), "timestamp"),
        ("clock_in_method", T.IntegerType(), "int"),
        ("clock_out_method", T.IntegerType(), "int"),
        ("status", T.IntegerType(), "int"),
        ("split", T.BooleanType(), "bool"),
        ("documentation", S, "text"),
        ("general_comment_char_count", T.IntegerType(), "int"),
    ],
    # Column order of the visit CSV export.
    header=[
        "franchisor_id", "agency_id", "carelog_id", "caregiver_id", "parent_id",
        "start_datetime", "end_datetime", "clock_in_actual_datetime",
        "clock_out_actual_datetime", "clock_in_method", "clock_out_method", "status",
        "split", "documentation", "general_comment_char_count",
    ],
    required=[
        "franchisor_id", "agency_id", "carelog_id", "caregiver_id",
        "start_datetime", "end_datetime",
    ],
    # VARCHAR(255) for every text column but the TEXT documentation column.
    text_limits={
        "franchisor_id": 255, "agency_id": 255, "carelog_id": 255,
        "caregiver_id": 255, "parent_id": 255,
    },
    schedule=["start_datetime", "end_datetime"],
)

SPECS = {"caregivers": CAREGIVERS, "carelogs": CARELOGS}


def export_schema(spec: TableSpec) -> T.StructType:
    """Schema of a landed export: every header field as text plus file metadata."""
    return T.StructType(
        [T.StructField(c, S, True) for c in spec.header]
        + [
            T.StructField("source_file", S, True),
            T.StructField("record_no", T.LongType(), True),
            T.StructField("exported_at", T.TimestampNTZType(), True),
        ]
    )
