"""Column-level functions: lenient parsing, clock and calendar fields."""

from tarmac.functions.calendar import (
    expand_calendar,
    expand_calendar_named,
    hour_1_to_24,
    weekday_name,
    weekday_number,
)
from tarmac.functions.parsing import (
    at_clock,
    blank_to_null,
    clock_hour,
    clock_hour_1_to_24,
    hhmm_clock,
    iso_date_prefix,
    lenient_int,
)
from tarmac.functions.util import as_col, quote

__all__ = [
    "as_col",
    "at_clock",
    "blank_to_null",
    "clock_hour",
    "clock_hour_1_to_24",
    "expand_calendar",
    "expand_calendar_named",
    "hhmm_clock",
    "hour_1_to_24",
    "iso_date_prefix",
    "lenient_int",
    "quote",
    "weekday_name",
    "weekday_number",
]
