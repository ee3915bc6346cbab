"""Built-in string and number expressions shared by the operators.

All of these are JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Go's unicode.IsSpace sees it: ASCII tab, LF, VT, FF,
# CR and space, NEL, no-break space, ogham space mark, the U+2000..U+200A
# spaces, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space U+3000.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_TRIM_PATTERN = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"

# Largest unsigned and signed 64-bit values, used to range-check digit strings.
UINT64_MAX = "18446744073709551615"
INT64_MAX = "9223372036854775807"
INT64_MIN_ABS = "9223372036854775808"


def unicode_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only strips ASCII spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def _fits(digits: Column, limit: str) -> Column:
    """True when a string of ASCII digits, leading zeros removed, is at most ``limit``."""
    stripped = F.regexp_replace(digits, "^0+(?=.)", "")
    n = F.length(stripped)
    return (n < len(limit)) | ((n == len(limit)) & (stripped <= F.lit(limit)))


def parse_unsigned_id(c: Column) -> Column:
    """Parse an unsigned 64-bit decimal (ASCII digits only) into a BIGINT, else null.

    Values above the BIGINT range but within 64 bits are valid numbers that
    can name no row; they parse to null as well, and callers tell the two
    cases apart with :func:`is_unsigned_decimal`.
    """
    ok = c.rlike(r"^[0-9]+\z") & _fits(c, INT64_MAX)
    return F.when(ok, c.try_cast("bigint"))


def is_unsigned_decimal(c: Column) -> Column:
    """ASCII digits only, and within the unsigned 64-bit range."""
    return F.coalesce(c.rlike(r"^[0-9]+\z") & _fits(c, UINT64_MAX), F.lit(False))


def parse_signed_long(c: Column) -> Column:
    """Parse an optionally signed decimal that fits a signed 64-bit integer, else null."""
    digits = F.regexp_replace(c, "^[+-]", "")
    neg = c.startswith("-")
    ok = c.rlike(r"^[+-]?[0-9]+\z") & F.when(neg, _fits(digits, INT64_MIN_ABS)).otherwise(
        _fits(digits, INT64_MAX))
    return F.when(ok, c.try_cast("bigint"))


def like_contains(term: str) -> str:
    """LIKE pattern matching ``term`` anywhere; ``%`` and ``_`` stay wildcards, backslash is literal."""
    return "%" + term.replace("\\", "\\\\") + "%"
