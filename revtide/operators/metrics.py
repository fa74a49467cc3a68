"""Growth metrics per company and month.

Metrics are derived from revenue because the percentages that companies publish are rounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from revtide.functions.months import month_of
from revtide.functions.numbers import growth
from revtide.functions.timeline import (
    previous_month_value,
    with_period_columns,
    lag_rows,
    company_window,
    previous_year_value,
    year_to_date_window,
)

METRIC_COLUMNS = (
    "code",
    "date",
    "revenue",
    "mom",
    "yoy",
    "ma3",
    "ttm",
    "ttm_yoy",
    "cum",
    "cum_yoy",
    "record",
)


def with_metrics(facts: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Add all metric columns to the facts. Spark prunes any that are not selected downstream.

    - ``mom``, ``yoy``: month-over-month and year-over-year growth.
    - ``ma3``, ``ttm``: three-month moving average and trailing twelve-month sum, null until the window is full.
    - ``ttm_yoy``: year-over-year growth of ``ttm``.
    - ``cum``, ``cum_prev``, ``cum_yoy``: year-to-date revenue, its prior-year value, and its year-over-year growth.
    - ``record``: whether revenue matches or exceeds all earlier months.

    By default, lags count stored rows and ignore gaps between months. With ``by_calendar``, a metric that depends
    on a missing month is null. Year-to-date metrics always use calendar months.
    """

    def lag_month(name: str) -> Column:
        return previous_month_value(name) if by_calendar else lag_rows(name, 1)

    def lag_year(name: str) -> Column:
        return previous_year_value(name) if by_calendar else lag_rows(name, 12)

    def trailing_sum(months: int) -> Column:
        period_span = col("period") - lag_rows("period", months - 1)
        is_full_window = (
            period_span == months - 1 if by_calendar else period_span.isNotNull()
        )
        return when(
            is_full_window,
            F.sum("revenue").over(company_window().rowsBetween(1 - months, 0)),
        )

    running_max = F.max("revenue").over(
        company_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_period_columns(facts)
        .withColumns(
            {
                "mom": growth("revenue", lag_month("revenue")),
                "yoy": growth("revenue", lag_year("revenue")),
                "ma3": trailing_sum(3) / 3,
                "ttm": trailing_sum(12),
                "cum": F.sum("revenue").over(year_to_date_window()),
                "record": col("revenue") >= running_max,
            }
        )
        .withColumns(
            {
                "ttm_yoy": growth("ttm", lag_year("ttm")),
                "cum_prev": previous_year_value("cum"),
            }
        )
        .withColumn("cum_yoy", growth("cum", "cum_prev"))
    )


def build_metrics_table(facts: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Return the metrics from ``with_metrics`` without the company attributes."""
    return with_metrics(facts, by_calendar).select(*METRIC_COLUMNS)


def compute_year_to_date(facts: DataFrame) -> DataFrame:
    """Compute year-to-date revenue and growth. ``ytd_comparable`` is true if neither year has a gap to date."""
    with_month_counts = with_metrics(facts).withColumn(
        "n_months", count("*").over(year_to_date_window()).cast("int")
    )
    is_complete = col("n_months") == month_of("date")
    is_comparable = is_complete & previous_year_value("n_months").eqNullSafe(
        col("n_months")
    )
    return with_month_counts.select(
        "code",
        "date",
        "cum",
        "n_months",
        "cum_prev",
        "cum_yoy",
        is_comparable.alias("ytd_comparable"),
    )


def find_record_highs(facts: DataFrame) -> DataFrame:
    """Return each month that set or matched a company's record high, along with the previous record."""
    return (
        with_metrics(facts)
        .filter("record")
        .select(
            "code",
            "date",
            "revenue",
            lag_rows("date", 1).alias("prev_date"),
            lag_rows("revenue", 1).alias("prev_revenue"),
            (col("period") - lag_rows("period", 1)).alias("months_since"),
        )
    )
