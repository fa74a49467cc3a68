"""Monthly aggregates across companies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

from revtide.functions.companies import group_name_for_rank
from revtide.functions.numbers import growth
from revtide.functions.timeline import previous_year_value
from revtide.operators.companies import with_sector_group
from revtide.operators.metrics import with_metrics
from revtide.operators.skew import with_rank

WHOLE_MARKET = "ALL"


def compute_group_growth(facts: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by sector group and market-wide. Growth counts only companies present in both years."""
    return (
        with_sector_group(facts)
        .withColumn("base", previous_year_value("revenue"))
        .groupingSets([["date", "group_rank"], ["date"]], "date", "group_rank")
        .agg(
            count("*").alias("n_companies"),
            F.sum("revenue").alias("total"),
            count("base").alias("n_comparable"),
            growth(
                F.sum(when(col("base").isNotNull(), col("revenue"))), F.sum("base")
            ).alias("yoy"),
        )
        .select(
            "date",
            coalesce(group_name_for_rank("group_rank"), lit(WHOLE_MARKET)).alias(
                "sector_group"
            ),
            "n_companies",
            col("total").alias("revenue"),
            "n_comparable",
            "yoy",
        )
    )


def compute_market_breadth(facts: DataFrame) -> DataFrame:
    """Count the companies that grew, declined or hit a record high each month, and compute the exact median growth.

    The median comes from a distributed ranking because the ``median`` aggregate would hold a whole month in one task.
    """
    yoy = col("yoy")
    growth_rates = with_metrics(facts).select(
        "date", "code", "yoy", "record", yoy.isNull().alias("unknown")
    )
    ranked = with_rank(
        growth_rates, ["yoy", "code"], within=["date", "unknown"], size="n_ranked"
    )
    is_median_row = F.abs(col("rank") - (col("n_ranked") + 1) / 2) < 1
    return ranked.groupBy("date").agg(
        count("*").alias("n_companies"),
        count_if(yoy >= 0).alias("n_up"),
        count_if(yoy < 0).alias("n_down"),
        count_if("unknown").alias("n_unknown"),
        count_if("record").alias("n_records"),
        avg(when(is_median_row, yoy)).alias("median_yoy"),
    )


def compute_growth_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
    accuracy: int = 500,
) -> DataFrame:
    """Estimate monthly year-over-year growth quantiles with a mergeable sketch, within ``1 / accuracy`` rank error."""
    quantiles = percentile_approx(
        "yoy", [percentile / 100 for percentile in percentiles], accuracy
    )
    monthly_quantiles = (
        with_metrics(facts)
        .filter(col("yoy").isNotNull())
        .groupBy("date")
        .agg(count("*").alias("n_companies"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        col("quantiles")[i].alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return monthly_quantiles.select("date", "n_companies", *quantile_cols)
