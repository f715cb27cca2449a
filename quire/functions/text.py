"""Parsing of the text fields in the exports into typed values.

Every function maps a Column to a Column built from Spark's own functions, so it stays inside
whole-stage code generation. Casts are strict under ANSI mode: text that cannot be read fails
the job, except for sale times, which are read leniently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known faults of the exports and the values the shop agreed to use for them.
BAD_SIGNUP_DATE = "2024-13-45"
REPAIRED_SIGNUP_DATE = "2024-12-30"
INVALID_SSN = "123-45-INVALID"
USER_PREFIX = "USER_"

DATE_PATTERN = "yyyy-MM-dd"
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# The Unicode White_Space characters: tab through carriage return, space, next line, no-break
# space, ogham space mark, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE = "".join(
    chr(c) for c in [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Decimal wide enough for any 64-bit id with a fractional part, so ids above 2**53 stay exact.
_ID_DECIMAL = "decimal(38,18)"


def signup_date(c: Column) -> Column:
    """The impossible date is repaired; other text must be a real YYYY-MM-DD date."""
    repaired = F.when(c == F.lit(BAD_SIGNUP_DATE), F.lit(REPAIRED_SIGNUP_DATE)).otherwise(c)
    return F.to_date(repaired, DATE_PATTERN)


def _strict_number(c: Column) -> Column:
    """Digits as a number. A cast alone would also take signs and spaces; they fail like any other text."""
    return F.when(c.isNull() | c.rlike(r"\A[0-9]+\z"), c).otherwise(F.concat(F.lit("not only digits: "), c)).cast("bigint")


def ssn_number(c: Column) -> Column:
    """The invalid marker becomes 0; otherwise dashes go and the digits are read as a number."""
    digits = F.replace(c, F.lit("-"), F.lit(""))
    return F.when(c == F.lit(INVALID_SSN), F.lit(0).cast("bigint")).otherwise(_strict_number(digits))


def strip_first(c: Column, prefix: str) -> Column:
    """Remove the first occurrence of ``prefix`` anywhere in the text."""
    return F.regexp_replace(c, "(?s)^(.*?)" + _regex_quote(prefix), "$1")


def user_number(c: Column) -> Column:
    """``USER_<n>`` to the customer id ``n``; null stays null, other text fails."""
    return _strict_number(strip_first(c, USER_PREFIX))


def title_number(c: Column) -> Column:
    """Title id text to a number: empty or null to 0, ``101.0`` to 101, truncated toward zero."""
    text = F.nullif(c.cast("string"), F.lit(""))
    return F.coalesce(text.cast(_ID_DECIMAL).cast("bigint"), F.lit(0).cast("bigint"))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces, tabs and newlines included."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def sale_time(c: Column) -> Column:
    """Sale time text to a naive timestamp.

    Only an exact ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time is read; empty text,
    date-only text, other layouts and impossible dates become null. The session zone is UTC,
    so the conversion to a naive time is exact.
    """
    text = F.nullif(strip_space(c), F.lit(""))
    return F.try_to_timestamp(text, F.lit(TIME_PATTERN)).cast("timestamp_ntz")


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
