"""Column expressions that turn raw plant text into typed values.

Every rule here is a pure Catalyst expression (regex checks plus ``try_``
casts), so parsing stays inside whole-stage codegen and never raises on bad
input: text that does not follow a rule becomes null.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the plants send in place of a value; read as null in text columns.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "NaN"]

# ISO 8601 instant: date, space or T, time, optional fraction, optional Z or +HH:MM / -HH:MM.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# A calendar date, optionally followed by a time written as in INSTANT_PATTERN.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"

# A whole number: optional sign, digits, optionally a point followed by zeros only.
WHOLE_NUMBER_PATTERN = r"^\s*([+-]?\d+)(\.0+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """Null for SQL null and for the missing-value tokens, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True when the text is SQL null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def parse_instant(c: str | Column) -> Column:
    """ISO 8601 text to a timestamp; an offset converts to UTC, none means UTC.

    Impossible dates (2024-02-30) and any other shape give null. The text is
    interpreted in the session time zone, which the jobs pin to UTC.
    """
    c = _col(c)
    return F.when(c.rlike(INSTANT_PATTERN), c.try_cast("timestamp"))


def parse_date_text(c: str | Column) -> Column:
    """A date, or a date with a time whose UTC date is taken; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.to_date(c.try_cast("timestamp")))


def parse_whole_number(c: str | Column) -> Column:
    """Trimmed text as a bigint when it is a whole number (``2.0`` is 2), else null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN),
                  F.regexp_extract(c, WHOLE_NUMBER_PATTERN, 1).try_cast("bigint"))


def date_key(c: str | Column) -> Column:
    """The (UTC) date of a timestamp or date as the integer yyyymmdd."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_text(c: str | Column) -> Column:
    """The (UTC) date as ``yyyyMMdd`` text."""
    return F.date_format(_col(c), "yyyyMMdd")


def month_key(date_key_col: str | Column) -> Column:
    """yyyymm from a yyyymmdd date key."""
    return F.floor(_col(date_key_col) / 100).cast("int")


def clip_non_negative(c: str | Column) -> Column:
    """Negative values become 0; null stays null."""
    c = _col(c)
    return F.when(c < 0, F.lit(0).cast("bigint")).otherwise(c)


def instant_literal(value: datetime | date | str) -> Column:
    """A timestamp literal for an instant; naive values and text mean UTC."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp")
