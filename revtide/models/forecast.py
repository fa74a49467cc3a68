"""Forecast each company's revenue one month ahead.

The model predicts the month-over-month change in log revenue from the company's average change for that calendar month
and its last three surprises (deviations from the seasonal average). A single linear model is pooled across companies.
It is refitted for each forecast month on strictly earlier months to avoid look-ahead bias.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    ln,
    min_by,
    when,
)

from revtide.functions.months import period_to_month, month_to_period
from revtide.functions.numbers import NTD_PER_STORED_UNIT, is_finite
from revtide.functions.timeline import (
    latest_month,
    previous_month_value,
    with_period_columns,
    lag_rows,
)
from revtide.models.regression import normal_equations
from revtide.sources.workspace import materialize

# Consecutive months of positive revenue required before a month is forecast or used for training.
WARM_UP_MONTHS = 24

# The prior is roughly the seasonal change minus half the last surprise. It is weak, so the data quickly dominates.
PRIOR_WEIGHTS = {
    "drift": 0.0,
    "usual": 0.9,
    "surprise_1": -0.5,
    "surprise_2": -0.2,
    "surprise_3": 0.0,
}
PRIOR_STRENGTH = 0.1

# Log changes beyond the first limit are treated as outliers rather than seasonality, and beyond the second as unit errors.
MAX_LOG_CHANGE = 1.5
UNIT_ERROR_LOG_CHANGE = math.log(200)
MAX_SURPRISE = 0.4


def backtest(facts: DataFrame, months: int = 12) -> DataFrame:
    """Return forecasts for the last ``months`` months with actuals and a naive baseline using last year's change."""
    forecasts = _compute_forecasts(
        facts.filter(col("revenue") > 0),
        month_to_period(latest_month(facts)) - months + 1,
    )
    return forecasts.select(
        "code", "date", col("revenue").alias("actual"), "naive", "forecast"
    )


def forecast_next_month(facts: DataFrame) -> DataFrame:
    """Return one forecast per company for the month after the latest in ``facts``, with the ``method`` used.

    The method is ``model`` given two consecutive years of positive revenue. Otherwise it falls back to ``naive``, the
    latest month scaled by last year's change, if all three inputs are positive, and then to ``last_positive``, the most
    recent positive revenue or 0 if there is none. A company with no row for the latest month also gets that last
    fallback value, with the method ``not_filing``.
    """
    last_period = month_to_period(latest_month(facts))
    revenue = col("revenue")
    positive_facts = facts.filter(revenue > 0).select("code", "date", "revenue")
    latest = positive_facts.filter(col("date") == latest_month(facts))
    next_month_rows = latest.select(
        "code", period_to_month(month_to_period("date") + 1).alias("date")
    )
    model_forecasts = _compute_forecasts(
        positive_facts.unionByName(next_month_rows, allowMissingColumns=True),
        last_period + 1,
    )

    def revenue_at_lag(months: int) -> Column:
        return F.max(when((col("age") == months) & (revenue > 0), revenue))

    facts_with_age = facts.withColumns(
        {
            "age": last_period - month_to_period("date"),
            "date": period_to_month(last_period + 1),
        }
    )
    fallbacks = facts_with_age.groupBy("code", "date").agg(
        (F.min("age") == 0).alias("is_filing"),
        (revenue_at_lag(0) * revenue_at_lag(11) / revenue_at_lag(12)).alias("naive"),
        min_by(revenue, when(revenue > 0, col("age"))).alias("last_positive"),
    )
    naive = when(is_finite("naive"), col("naive"))
    method = (
        when(col("forecast").isNotNull(), "model")
        .when(naive.isNotNull(), "naive")
        .when(col("is_filing"), "last_positive")
        .otherwise("not_filing")
    )
    forecast = coalesce("forecast", naive, "last_positive", lit(0.0))
    joined = fallbacks.join(model_forecasts.select("code", "forecast"), "code", "left")
    return joined.select(
        "code",
        "date",
        naive.alias("naive"),
        forecast.alias("forecast"),
        method.alias("method"),
    )


def _compute_forecasts(positive_facts: DataFrame, first_period: Column) -> DataFrame:
    examples = materialize(
        _build_training_examples(positive_facts).withColumn(
            "wanted", col("period") >= first_period
        )
    )
    log_change = sum(
        col("weights")[i] * col(name) for i, name in enumerate(PRIOR_WEIGHTS)
    )
    with_weights = examples.join(broadcast(_fit_weights_by_period(examples)), "period")
    return with_weights.withColumn(
        "forecast", col("anchor") * exp(_clip(log_change, MAX_LOG_CHANGE))
    )


def _build_training_examples(positive_facts: DataFrame) -> DataFrame:
    """Build one row per company and month with lagged features, base revenue (``anchor``) and the target log change."""
    log_change = col("step")
    calendar_month_window = Window.partitionBy("code", col("period") % 12).orderBy(
        "period"
    )
    seasonal_mean = avg(when(F.abs(log_change) < MAX_LOG_CHANGE, log_change)).over(
        calendar_month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    surprise = when(
        F.abs(log_change) < MAX_LOG_CHANGE,
        _clip(log_change - col("usual"), MAX_SURPRISE),
    ).otherwise(0.0)
    unit_correction = when(
        lag_rows("step", 1) > UNIT_ERROR_LOG_CHANGE, NTD_PER_STORED_UNIT
    ).otherwise(1.0)
    prev_revenue = lag_rows("revenue", 1)
    return (
        with_period_columns(positive_facts)
        .withColumn("step", ln("revenue") - ln(previous_month_value("revenue")))
        .withColumn("usual", coalesce(seasonal_mean, lit(0.0)))
        .withColumn("surprise", surprise)
        .select(
            "code",
            "date",
            "period",
            "revenue",
            (
                col("period") - lag_rows("period", WARM_UP_MONTHS) == WARM_UP_MONTHS
            ).alias("warmed_up"),
            (prev_revenue * lag_rows("revenue", 12) / lag_rows("revenue", 13)).alias(
                "naive"
            ),
            (prev_revenue / unit_correction).alias("anchor"),
            (col("usual") + col("surprise")).alias("target"),
            lit(1.0).alias("drift"),
            "usual",
            *(lag_rows("surprise", lag).alias(f"surprise_{lag}") for lag in (1, 2, 3)),
        )
        .filter("warmed_up")
    )


def _fit_weights_by_period(examples: DataFrame) -> DataFrame:
    """Fit weights per forecast period on an expanding window. The driver collects only one small matrix per period."""
    n_features = len(PRIOR_WEIGHTS)
    monthly_equations = examples.groupBy("period", "wanted").agg(
        normal_equations(list(PRIOR_WEIGHTS), "target")
    )
    cumulative = PRIOR_STRENGTH * np.column_stack(
        [np.eye(n_features), list(PRIOR_WEIGHTS.values())]
    )
    models = []
    for period, is_forecast_period, equations in sorted(monthly_equations.collect()):
        if is_forecast_period:
            models.append(
                {
                    "period": period,
                    "weights": np.linalg.solve(
                        cumulative[:, :n_features], cumulative[:, n_features]
                    ),
                }
            )
        cumulative += np.reshape(equations, cumulative.shape)
    schema = pa.schema({"period": pa.int32(), "weights": pa.list_(pa.float64())})
    return examples.sparkSession.createDataFrame(pa.Table.from_pylist(models, schema))


def _clip(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))
