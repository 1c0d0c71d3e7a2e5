"""Splitting UTF-8 text into words at byte level, without a regular expression per word."""

from __future__ import annotations

import string

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()

#: Lower-cases A-Z and leaves every other byte; UTF-8 sequences of other characters have no byte below 0x80.
LOWER = bytes.maketrans(_UPPER, _LOWER)

#: Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
ALPHANUMERIC = bytes(
    LOWER[b] if b >= 0x80 or chr(b) in string.ascii_letters + string.digits else 0x20 for b in range(256)
)


def utf8(text: str | None) -> bytes:
    """The text's bytes; none for a missing text."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def spaced_words(text: str | None) -> list[bytes]:
    """Lower-cased words between space, tab, newline, vertical tab, form feed and carriage return."""
    return utf8(text).translate(LOWER).split()


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return utf8(text).translate(ALPHANUMERIC).split()
