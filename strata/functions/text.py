"""Scalar text helpers: trimming, number and timestamp recognition.

Every helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Number shapes accepted by the jobs.
# Reading values: optional sign, digits, optional fraction, optional exponent.
NUMBER_WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Stock prices: optional sign, digits, optional fraction.
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Book prices: digits with an optional fraction.
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"

# ISO 8601 date-time: date, 'T' (or a blank), time, optional offset.
_ISO_DATETIME = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?\s*$"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_text(col: Column | str) -> Column:
    """Trim white space (Unicode aware) from both ends."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or NULL when the text is missing or only white space."""
    t = trim_text(col)
    return F.when(t != "", t)


def number_or_null(col: Column | str, pattern: str = NUMBER_WITH_EXPONENT) -> Column:
    """The trimmed text as a double when it has the given shape, else NULL."""
    c = _c(col)
    t = trim_text(c)
    # Most values need no trimming, which costs more than the match itself.
    return F.when(c.rlike(pattern), c.cast("double")).when(t.rlike(pattern), t.cast("double"))


def wall_clock(col: Column | str) -> Column:
    """ISO 8601 text to ``timestamp_ntz`` keeping the written date and time.

    The UTC offset or ``Z`` is dropped, as the stage tables do. Text that is
    not ISO 8601, or names an impossible date, gives NULL.
    """
    c = _c(col)
    date = F.regexp_extract(c, _ISO_DATETIME, 1)
    time = F.regexp_extract(c, _ISO_DATETIME, 2)
    return F.when(date != "", F.concat_ws(" ", date, time).try_cast("timestamp_ntz"))


def utc_offset_text(col: Column | str) -> Column:
    """The written offset ending of an ISO 8601 date-time: '+hh:mm', '-hh:mm', 'Z' or NULL."""
    off = F.regexp_extract(_c(col), _ISO_DATETIME, 3)
    return F.when(off != "", off)


def utc_instant(col: Column | str) -> Column:
    """ISO 8601 text with an offset to the UTC wall-clock time it names.

    NULL when the text carries no offset or does not parse, so two texts that
    name the same instant give the same value.
    """
    c = _c(col)
    local = wall_clock(c)
    off = utc_offset_text(c)
    digits = F.regexp_replace(off, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(digits, 2, 2).cast("int")
    minutes = F.substring(digits, 4, 2).cast("int")
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    return (
        F.when(off == "Z", local)
        .when(off.isNotNull(), local - shift)
    )
