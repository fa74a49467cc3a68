"""Month arithmetic.

Tables store months as ``YYYY-MM`` strings. Arithmetic uses the *period*, the number of months since January of
year 0, so that consecutive months differ by one.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    dayofmonth,
    floor,
    lit,
    lpad,
    make_date,
    sequence,
    substring,
    when,
)

from revtide.functions.text import ColumnOrName, as_column, matches_fully

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"

# First month to collect, unless a run or request specifies another.
DEFAULT_START = "2019-01"

# A month's revenue must be filed by this day of the following month.
DEADLINE_DAY = 10


def checked_month(text: str) -> str:
    """Validate a ``YYYY-MM`` option value and return it unchanged, or raise ``ValueError``."""
    if not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"Expected a month as YYYY-MM, not {text!r}.")
    return text


def is_month(text: ColumnOrName) -> Column:
    return matches_fully(text, MONTH_PATTERN)


def year_of(month: ColumnOrName) -> Column:
    return substring(month, 1, 4).try_cast("int")


def month_of(month: ColumnOrName) -> Column:
    """Extract the calendar month, 1 to 12."""
    return substring(month, 6, 2).try_cast("int")


def month_to_period(month: ColumnOrName) -> Column:
    return year_of(month) * 12 + month_of(month) - 1


def date_to_period(date: ColumnOrName) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def period_to_month(period: ColumnOrName) -> Column:
    """Format a period as ``YYYY-MM``."""
    period = as_column(period)
    year = floor(period / 12).cast("string")
    month = (period % 12 + 1).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def period_to_date(period: ColumnOrName, day: int) -> Column:
    """Convert a period and a day of the month to a date."""
    period = as_column(period)
    return make_date(floor(period / 12).cast("int"), period % 12 + 1, lit(day))


def latest_due_period(as_of_date: ColumnOrName) -> Column:
    """Return the latest period whose filing deadline is on or before ``as_of_date``."""
    return date_to_period(as_of_date) - when(
        dayofmonth(as_of_date) >= DEADLINE_DAY, 1
    ).otherwise(2)


def periods_between(start: Column, end: Column) -> Column:
    """Return the periods from ``start`` to ``end`` inclusive; empty rather than descending if ``start`` is later."""
    return when(start <= end, sequence(start, end)).otherwise(
        array().cast("array<int>")
    )
