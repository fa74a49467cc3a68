"""Estimate each company's compound growth, annual seasonality and February effect."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    cos,
    count,
    exp,
    expr,
    hypot,
    lit,
    ln,
    sin,
)

from revtide.functions.months import month_of, month_to_period
from revtide.models.regression import normal_equations

# Time is measured from this year to keep the sums of squares small. The fitted factors don't depend on it.
ORIGIN_YEAR = 2020


def fit_seasonal_trend(facts: DataFrame, min_months: int = 24) -> DataFrame:
    """Fit ``ln(revenue) = a + b*years + c*sin + d*cos + e*february`` per company by ordinary least squares.

    Only months with positive revenue are used. A company needs at least ``min_months`` of them, covering all 12
    calendar months. The results are multiplicative factors: annual growth, seasonal amplitude, and the February
    effect relative to the seasonal curve.
    """
    month = month_of("date")
    angle = month * (2 * math.pi / 12)
    features = {
        "level": lit(1.0),
        "years": month_to_period("date") / 12 - ORIGIN_YEAR,
        "sine": sin(angle),
        "cosine": cos(angle),
        "february": (month == 2).cast("double"),
    }
    companies = (
        facts.filter(col("revenue") > 0)
        .withColumns({**features, "log_revenue": ln("revenue"), "month": month})
        .groupBy("code")
        .agg(
            count("*").cast("int").alias("n_months"),
            expr("bit_count(bit_or(shiftleft(1, month)))").alias("n_calendar_months"),
            normal_equations(list(features), "log_revenue").alias("equations"),
        )
        .filter((col("n_months") >= min_months) & (col("n_calendar_months") == 12))
    )
    coefficients = {name: col("fit")[i] for i, name in enumerate(features)}
    return companies.withColumn(
        "fit", _solve_normal_equations("equations", len(features))
    ).select(
        "code",
        "n_months",
        exp(coefficients["years"]).alias("annual_factor"),
        exp(hypot(coefficients["sine"], coefficients["cosine"])).alias("season_factor"),
        exp(coefficients["february"]).alias("february_factor"),
    )


def _solve_normal_equations(equations_col: str, n_features: int) -> Column:
    """Solve each row's normal equations for its coefficients, vectorized over Arrow batches."""

    def solve(batch: pa.Array) -> pa.Array:
        systems = batch.flatten().to_numpy().reshape(-1, n_features, n_features + 1)
        coefficients = np.linalg.solve(
            systems[..., :n_features], systems[..., n_features:]
        )
        return pa.FixedSizeListArray.from_arrays(coefficients.ravel(), n_features).cast(
            pa.list_(pa.float64())
        )

    return arrow_udf(solve, "array<double>")(equations_col)
