"""Queries that rank companies and compute monthly market aggregates."""

from pyspark.sql import DataFrame, SparkSession

from revtide.operators import market, rankings
from revtide.sources.inputs import read_history


def yoy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly report: rank companies by year-over-year growth in the latest month and flag record highs."""
    return rankings.yoy_ranking(read_history(spark, data_dir))


def size_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by their latest monthly revenue. The dashboard defaults to the top-ranked company."""
    return rankings.rank_by_size(read_history(spark, data_dir))


def ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth ranking for every month, with each company's rank in the previous month."""
    return rankings.build_ranking_history(read_history(spark, data_dir))


def group_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-growing companies per sector group and month."""
    return rankings.find_group_leaders(read_history(spark, data_dir))


def group_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and like-for-like growth for each sector group and the overall market."""
    return market.compute_group_growth(read_history(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly median growth and counts of companies that grew, declined or hit a record high."""
    return market.compute_market_breadth(read_history(spark, data_dir))


def growth_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of growth across companies for each month."""
    return market.compute_growth_quantiles(read_history(spark, data_dir))
