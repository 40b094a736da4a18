"""Forgiving casts from text, as native column expressions.

Raw feeds carry numbers and instants as text. Each helper turns a bad value
into null instead of failing the query, and is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 instant must start with a calendar date; a bare clock time would
# otherwise be read as that time today.
_DATE_PREFIX = r"^\s*\d{4}-\d{2}-\d{2}"


def iso_instant(c: Column) -> Column:
    """ISO 8601 text to a UTC timestamp; text without an offset is UTC.

    Text without a date, empty or unparsable text gives null. The session
    time zone must be UTC for offset-less text to mean UTC.
    """
    return F.when(c.rlike(_DATE_PREFIX), c.try_cast("timestamp"))


def whole_number(c: Column, type_name: str = "bigint") -> Column:
    """Numeric text to an integer type through a decimal, so '34012.0' is 34012."""
    return c.try_cast("decimal(38,10)").try_cast(type_name)


def real_number(c: Column) -> Column:
    """Numeric text to a double; empty or unparsable text is null, 'NaN' stays NaN."""
    return c.try_cast("double")


def text_boolean(c: Column) -> Column:
    """'true' / 'false' (any case, surrounding blanks ignored) to a boolean, else null."""
    t = F.lower(F.trim(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def is_missing(c: Column) -> Column:
    """True when a double is null or NaN, the two ways a coordinate is absent."""
    return c.isNull() | F.isnan(c)


def ntz(text: str) -> Column:
    """A literal timestamp without time zone, e.g. ``ntz('2026-07-01 00:00:00')``."""
    return F.lit(str(text)).cast("timestamp_ntz")


def day(text: str) -> Column:
    """A literal date, e.g. ``day('2026-07-01')``."""
    return F.lit(str(text)).cast("date")
