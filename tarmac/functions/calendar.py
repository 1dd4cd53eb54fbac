"""Calendar fields derived from dates and times, for reports by month, weekday and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.util import as_col


def weekday_number(col: str | Column) -> Column:
    """Weekday 1 = Sunday .. 7 = Saturday."""
    return F.dayofweek(as_col(col))


def weekday_name(col: str | Column) -> Column:
    """English three-letter weekday name, ``Sun`` .. ``Sat``."""
    return F.date_format(as_col(col), "E")


def hour_1_to_24(hour: str | Column) -> Column:
    """Re-express an hour 0-23 on the clock-face scale 1-24, midnight being 24."""
    h = as_col(hour)
    return F.when(h == 0, F.lit(24)).otherwise(h)


def expand_calendar(
    df: DataFrame, date_col: str, time_col: str | None = None, hour_col: Column | None = None
) -> DataFrame:
    """Add ``<date>Year``, ``<date>Month``, ``<date>Day``, ``<date>Weekday`` (1 = Sunday) and
    ``<time>Hour`` (0-23) in one projection.

    ``hour_col`` overrides how the hour is computed (for example from a clock string, so rows
    without a date keep their hour).
    """
    d = as_col(date_col)
    derived = {
        f"{date_col}Year": F.year(d),
        f"{date_col}Month": F.month(d),
        f"{date_col}Day": F.dayofmonth(d),
        f"{date_col}Weekday": weekday_number(d),
    }
    if time_col is not None:
        derived[f"{time_col}Hour"] = hour_col if hour_col is not None else F.hour(as_col(time_col))
    return df.withColumns(derived)


def expand_calendar_named(df: DataFrame, date_col: str) -> DataFrame:
    """Add year, month and day read from the ``yyyy-MM-dd`` text of the date, and the weekday's name.

    A second route to the same calendar parts as :func:`expand_calendar`, kept for reports
    that show weekday names.
    """
    parts = F.split(as_col(date_col).cast("string"), "-")
    return df.withColumns(
        {
            f"{date_col}Year": F.get(parts, 0).try_cast("int"),
            f"{date_col}Month": F.get(parts, 1).try_cast("int"),
            f"{date_col}Day": F.get(parts, 2).try_cast("int"),
            f"{date_col}Weekday": weekday_name(date_col),
        }
    )
