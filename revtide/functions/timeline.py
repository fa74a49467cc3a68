"""Window functions over each company's monthly time series.

The store has one row per company and month, so window size is bounded by the number of months, not the table size.
All windows share the same partitioning and ordering, so any number of these expressions cost one shuffle and one sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, last, when

from revtide.functions.months import month_of, month_to_period, year_of
from revtide.functions.text import ColumnOrName


def with_period_columns(facts: DataFrame) -> DataFrame:
    """Add the ``period`` and ``yyyymm`` columns required by the expressions below.

    Windows are ordered by ``yyyymm``. Its numeric gap between December and January lets a range frame stop at the
    year boundary, so year-to-date sums need no second sort.
    """
    return facts.withColumns(
        {
            "period": month_to_period("date"),
            "yyyymm": year_of("date") * 100 + month_of("date"),
        }
    )


def company_window() -> WindowSpec:
    return Window.partitionBy("code").orderBy("yyyymm")


def year_to_date_window() -> WindowSpec:
    return company_window().rangeBetween(-11, 0)


def lag_rows(value: ColumnOrName, offset: int) -> Column:
    """Return the value ``offset`` rows earlier, regardless of missing months. A negative offset acts as a lead."""
    return lag(value, offset).over(company_window())


def previous_month_value(value: ColumnOrName) -> Column:
    """Return the value for the previous calendar month, or null if that month has no row."""
    return when(lag_rows("period", 1) == col("period") - 1, lag_rows(value, 1))


def previous_year_value(value: ColumnOrName) -> Column:
    """Return the value for the same month of the previous year, or null if that month has no row."""
    return first(value).over(company_window().rangeBetween(-100, -100))


def last_row_value(value: ColumnOrName) -> Column:
    """Return the value from the company's last row, even if it is null."""
    return last(value).over(
        company_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )


def is_last_row() -> Column:
    return lag_rows("yyyymm", -1).isNull()


def latest_month(facts: DataFrame) -> Column:
    """Return the maximum ``date`` across the whole table, as a scalar subquery."""
    return facts.agg(F.max("date")).scalar()
