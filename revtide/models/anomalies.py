"""Detect anomalies in monthly revenue.

Expected log revenue is the sum of three components: the company's local level, its seasonal effect, and the sector
effect for that month. Level and seasonality are leave-one-out medians and the sector effect is a trimmed mean, so an
outlier does not bias its own expected value. Residuals are scaled by a robust estimate of the company's standard
deviation.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    greatest,
    lit,
    ln,
    percentile,
    size,
    sort_array,
    when,
    xxhash64,
)

from revtide.functions.numbers import median_of_sorted
from revtide.functions.text import null_to_empty
from revtide.functions.timeline import last_row_value, with_period_columns, lag_rows
from revtide.operators.skew import broadcast_if_small
from revtide.sources.workspace import materialize

MIN_OTHER_YEARS = 2
MIN_MONTHS = 12

# Larger log deviations are treated as company-specific and excluded from the sector effect.
SHARED_MOVE_LIMIT = 0.5

# Sector effects are shrunk toward the market effect, which is weighted as this many additional companies.
MARKET_WEIGHT = 5

# 80% of a normal distribution lies within 1.2816 standard deviations of the mean. The estimate is floored at
# MIN_STDDEV so that the first small change in a constant series is not flagged.
SCATTER_QUANTILE = 0.8
SCATTER_QUANTILE_WIDTH = 1.2816
MIN_STDDEV = 0.03

UNIT_ERROR_RATIO = 200.0


def detect_revenue_anomalies(facts: DataFrame, threshold: float = 4.5) -> DataFrame:
    """Return rows at least ``threshold`` standard deviations from ``expected``, classified by ``kind``.

    Zero and negative values are also flagged, with a null ``score``, if the company otherwise has positive revenue.
    """
    ratio = col("revenue") / col("expected")
    score = col("score")
    kind = (
        when(col("revenue") < 0, "negative")
        .when(col("revenue") == 0, "zero")
        .when(F.abs(score) < threshold, None)
        .when(ratio >= UNIT_ERROR_RATIO, "unit_slip")
        .when(score > 0, "spike")
        .when(score < 0, "drop")
    )
    return (
        estimate_expected_revenue(facts)
        .withColumn("kind", kind)
        .dropna(subset=["expected", "kind"])
    )


def estimate_expected_revenue(facts: DataFrame) -> DataFrame:
    """Return each row with its ``expected`` revenue and ``score``, which are null if history is insufficient."""
    baselines = materialize(_with_company_baseline(facts))
    company_window = Window.partitionBy("code")
    residual_quantile = percentile(F.abs("residual"), SCATTER_QUANTILE).over(
        company_window
    )
    stddev = greatest(residual_quantile / SCATTER_QUANTILE_WIDTH, lit(MIN_STDDEV))
    return (
        baselines.join(
            broadcast_if_small(_compute_sector_effects(baselines)),
            ["sector_id", "date"],
            "left",
        )
        .withColumn("log_expected", col("log_own") + coalesce("move", lit(0.0)))
        .withColumn("residual", ln("revenue") - col("log_expected"))
        .select(
            "code",
            "date",
            "revenue",
            exp("log_expected").alias("expected"),
            when(
                count("residual").over(company_window) >= MIN_MONTHS,
                col("residual") / stddev,
            ).alias("score"),
        )
    )


def _with_company_baseline(facts: DataFrame) -> DataFrame:
    """Add the baseline ``log_own``: the company's seasonal effect plus its median level over six neighboring months."""
    calendar_month_window = Window.partitionBy("code", col("period") % 12)
    position = coalesce(array_position("swings", col("swing")), size("swings") + 1)
    other_years = concat(
        F.slice("swings", 1, position - 1),
        F.slice("swings", position + 1, size("swings")),
    )
    seasonal_effect = when(
        size("others") >= MIN_OTHER_YEARS, median_of_sorted("others")
    ).otherwise(0.0)
    return (
        with_period_columns(facts)
        .withColumns(
            {
                "log_revenue": ln("revenue"),
                "sector_id": xxhash64(null_to_empty("sector")),
            }
        )
        .withColumns(
            {
                "swing": col("log_revenue") - _neighbor_median("log_revenue", 6),
                "sector_id": last_row_value("sector_id"),
            }
        )
        .withColumn("swings", collect_list("swing").over(calendar_month_window))
        .withColumn("others", sort_array(other_years))
        .withColumn("season", seasonal_effect)
        .withColumn("level", col("log_revenue") - col("season"))
        .select(
            "code",
            "date",
            "revenue",
            "sector_id",
            (_neighbor_median("level", 3) + col("season")).alias("log_own"),
        )
    )


def _compute_sector_effects(baselines: DataFrame) -> DataFrame:
    """Compute the trimmed mean deviation from company baselines per sector and month, shrunk toward the market."""
    deviations = baselines.withColumn("deviation", ln("revenue") - col("log_own"))
    sectors = (
        deviations.filter(F.abs("deviation") < SHARED_MOVE_LIMIT)
        .groupBy("sector_id", "date")
        .agg(F.sum("deviation").alias("total"), count("*").alias("n"))
    )
    market = sectors.groupBy("date").agg(
        (F.sum("total") / (F.sum("n") + MARKET_WEIGHT)).alias("market_move")
    )
    sector_effect = (col("total") + MARKET_WEIGHT * col("market_move")) / (
        col("n") + MARKET_WEIGHT
    )
    return sectors.join(broadcast(market), "date").select(
        "sector_id", "date", sector_effect.alias("move")
    )


def _neighbor_median(col_name: str, radius: int) -> Column:
    """Return the rolling median over ``radius`` rows on either side, excluding the current row."""
    neighbors = (
        coalesce(lag_rows(col_name, lag), lit(math.inf))
        for lag in range(-radius, radius + 1)
        if lag
    )
    return median_of_sorted(sort_array(array_remove(array(*neighbors), math.inf)))
