"""Queries on per-company revenue growth."""

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import metrics, series
from revtide.sources.inputs import read_history


def revenue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all growth metrics per company and month using row-based windows."""
    return metrics.build_metrics_table(read_history(spark, data_dir))


def calendar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth metrics using calendar-month windows, so missing months never misalign a comparison."""
    return metrics.build_metrics_table(read_history(spark, data_dir), by_calendar=True)


def ytd_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date revenue and growth, flagging rows where both years are complete through that month."""
    return metrics.compute_year_to_date(read_history(spark, data_dir))


def record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month that set or tied a company's record high, along with the previous high."""
    return metrics.find_record_highs(read_history(spark, data_dir))


def growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's streaks of consecutive months with year-over-year growth."""
    return series.find_growth_streaks(read_history(spark, data_dir))


def new_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute combined January and February growth, which removes the effect of Lunar New Year timing."""
    return series.compute_new_year_growth(read_history(spark, data_dir))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and growth by quarter and year."""
    return series.compute_period_growth(read_history(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median ratio of each calendar month's revenue to the company's annual mean."""
    return series.compute_seasonal_index(read_history(spark, data_dir))


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous monthly series per company, interpolating and flagging missing months."""
    return series.fill_gaps(read_history(spark, data_dir))


def smoothed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average of revenue per company, starting from its first month."""
    return series.smooth_revenue(read_history(spark, data_dir))
