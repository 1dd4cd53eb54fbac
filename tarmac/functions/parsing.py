"""Lenient parsing of text fields into typed columns.

All functions return Column expressions built from Spark's own functions, so they stay inside
whole-stage code generation and behave the same whatever the session's ANSI setting is: bad
input becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.util import as_col

# A number with an optional sign and an optional plain decimal fraction ('12', '-3', '12.7', '.5'),
# capturing the sign and the whole part; the lookahead demands at least one digit.
_PLAIN_NUMBER = r"^(?<sign>[+-]?)(?=\.?[0-9])(?<whole>[0-9]*)(?:\.[0-9]*)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A wall-clock time HH:mm:ss with hour 00-23.
_CLOCK_HMS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A wall-clock time HHmm with hour 00-23.
_CLOCK_HHMM = r"^([01][0-9]|2[0-3])[0-5][0-9]$"


def lenient_int(col: str | Column) -> Column:
    """Text to int the forgiving way: trim spaces, drop a plain decimal fraction, keep a sign.

    ``' 8 '`` gives 8, ``'12.7'`` 12, ``'-12.7'`` -12 and ``'.5'`` 0; ``''``, ``'n/a'``,
    ``'1e2'``, text with a tab or line end and values outside the int range give NULL.
    """
    # The cast would also trim tabs and line ends; such text doesn't begin or end like a number.
    trimmed = F.trim(as_col(col))
    text = F.when((trimmed >= "+") & (F.substring(trimmed, -1, 1) >= "."), trimmed)
    # Whole numbers, the usual case, cast directly. Only text with a '.' goes through the
    # regex, which rewrites a plain number to its sign, a leading 0 and its whole part
    # ('-12.7' -> '-012', '.5' -> '0') and leaves anything else to fail the cast.
    whole = F.regexp_replace(text, _PLAIN_NUMBER, "${sign}0${whole}")
    return F.coalesce(text.try_cast("int"), F.when(F.instr(text, ".") > 0, whole.try_cast("int")))


def iso_date_prefix(col: str | Column) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; anything else, or an impossible day, is NULL."""
    text = F.substring(as_col(col), 1, 10)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def blank_to_null(col: str | Column) -> Column:
    """Empty text becomes NULL; other values are kept as written."""
    c = as_col(col)
    return F.when(c != "", c)


def is_clock(col: str | Column) -> Column:
    """Whether the text is a valid ``HH:mm:ss`` clock (hour 00-23)."""
    return as_col(col).rlike(_CLOCK_HMS)


def clock_hour(col: str | Column) -> Column:
    """Hour 0-23 of an ``HH:mm:ss`` clock string, NULL when the text is not a valid clock."""
    c = as_col(col)
    return F.when(c.rlike(_CLOCK_HMS), F.substring(c, 1, 2).cast("int"))


def clock_hour_1_to_24(col: str | Column) -> Column:
    """Hour of an ``HH:mm:ss`` clock on the 1-24 scale, midnight written as 24."""
    hour = clock_hour(col)
    return F.when(hour == 0, F.lit(24)).otherwise(hour)


def at_clock(date_col: str | Column, clock_col: str | Column) -> Column:
    """Timestamp (without time zone) of an ``HH:mm:ss`` clock on a date; NULL if either is missing or bad."""
    clock = as_col(clock_col)
    text = F.concat(as_col(date_col).cast("string"), F.lit(" "), clock)
    return F.when(clock.rlike(_CLOCK_HMS), text.try_cast("timestamp_ntz"))


def hhmm_clock(col: str | Column, pos: int = 1, length: int = 4) -> Column:
    """Parse ``length`` characters from 1-based ``pos`` as ``HHmm`` into a time on 1970-01-01.

    Slices that are short, not all digits or out of range (hour 24, minute 61) give NULL. The
    result has no time zone, so it never shifts with the session's zone.
    """
    piece = F.substring(as_col(col), pos, length)
    offset = F.make_dt_interval(
        F.lit(0), F.substring(piece, 1, 2).cast("int"), F.substring(piece, 3, 2).cast("int")
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(piece.rlike(_CLOCK_HHMM), epoch + offset)
