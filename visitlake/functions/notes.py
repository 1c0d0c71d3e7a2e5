"""Rules on the free-text visit note (``documentation``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOC = "documentation"

# Fixed doubled-word patterns treated as suspicious repetition.
REPETITIVE_PATTERNS = ["performed performed", "completed completed", "provided provided"]

# The five documentation quality rules, as (label, predicate builder), in report order.
LABEL_EMPTY = "Empty or Missing Documentation"
LABEL_SHORT = "Unusually Short Documentation (<10 characters)"
LABEL_LONG = "Unusually Long Documentation (>1000 characters)"
LABEL_REPETITIVE = "Suspicious Repetitive Patterns"
LABEL_MARKUP = "Contains HTML or Special Characters"


def trimmed_length(c: Column | None = None) -> Column:
    """Length in code points after removing spaces (U+0020 only) at both ends."""
    c = F.col(DOC) if c is None else c
    return F.length(F.trim(c))


def is_documented() -> Column:
    """Non-NULL and non-empty after trimming spaces; a lone tab counts."""
    return F.coalesce(trimmed_length() > 0, F.lit(False))


def note_length() -> Column:
    """Untrimmed length in code points; 0 for NULL."""
    return F.coalesce(F.length(F.col(DOC)), F.lit(0))


def quality_rules() -> list[tuple[str, Column]]:
    doc = F.col(DOC)
    tl = trimmed_length()
    repetitive = F.lit(False)
    for p in REPETITIVE_PATTERNS:
        repetitive = repetitive | doc.contains(p)
    return [
        (LABEL_EMPTY, doc.isNull() | (tl == 0)),
        (LABEL_SHORT, tl.between(1, 9)),
        (LABEL_LONG, F.length(doc) > 1000),
        (LABEL_REPETITIVE, repetitive),
        (LABEL_MARKUP, doc.contains("<") | doc.contains("&")),
    ]


def has_fixed_repetition() -> Column:
    doc = F.col(DOC)
    out = F.lit(False)
    for p in REPETITIVE_PATTERNS:
        out = out | doc.contains(p)
    return F.coalesce(out, F.lit(False))
