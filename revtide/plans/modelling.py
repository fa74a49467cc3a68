"""Queries that fit models to the revenue history."""

from pyspark.sql import DataFrame, SparkSession

from revtide.models import anomalies, clusters, forecast, index, peers, trend
from revtide.sources.inputs import read_history


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of typical company revenue, controlling for changes in the set of listed companies."""
    return index.compute_market_index(read_history(spark, data_dir))


def trend_season_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each company's compound growth rate, annual seasonality and February effect."""
    return trend.fit_seasonal_trend(read_history(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-month-ahead forecasts over the last twelve months, alongside actuals and a naive baseline."""
    return forecast.backtest(read_history(spark, data_dir))


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's revenue for the next unreported month."""
    return forecast.forecast_next_month(read_history(spark, data_dir))


def growth_peers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five approximate nearest neighbors by recent growth pattern."""
    return peers.find_growth_peers(read_history(spark, data_dir))


def seasonality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into at most six clusters by seasonal profile."""
    return clusters.seasonality_clusters(read_history(spark, data_dir))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect revenue outliers relative to the company's baseline level, its seasonality and its sector's trend."""
    return anomalies.detect_revenue_anomalies(read_history(spark, data_dir))
