"""Time series operators on each company's monthly revenue. Each requires one shuffle, by company."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    median,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from revtide.functions.months import month_of, period_to_month, year_of
from revtide.functions.numbers import growth
from revtide.functions.timeline import (
    latest_month,
    previous_month_value,
    with_period_columns,
    lag_rows,
    company_window,
    previous_year_value,
)

FULL_YEAR = "FY"


def find_growth_streaks(facts: DataFrame) -> DataFrame:
    """Find runs of consecutive months with year-over-year growth from a positive base.

    A streak is ``ongoing`` if it ends in the latest month.
    """
    prior_year_revenue = previous_year_value("revenue")
    growth_months = (
        with_period_columns(facts)
        .withColumn(
            "grows", (prior_year_revenue > 0) & (col("revenue") > prior_year_revenue)
        )
        .filter("grows")
    )
    streaks = (
        growth_months.withColumn(
            "streak", col("period") - row_number().over(company_window())
        )
        .groupBy("code", "streak")
        .agg(
            period_to_month(F.min("period")).alias("first_month"),
            period_to_month(F.max("period")).alias("last_month"),
            count("*").cast("int").alias("n_months"),
        )
    )
    return streaks.drop("streak").withColumn(
        "ongoing", col("last_month") == latest_month(facts)
    )


def compute_new_year_growth(facts: DataFrame) -> DataFrame:
    """Compute combined January and February growth, since Lunar New Year shifts sales between the two months."""
    jan_feb = with_period_columns(facts.filter(month_of("date") <= 2)).withColumns(
        {
            "both": previous_month_value("revenue") + col("revenue"),
            "own_yoy": growth("revenue", previous_year_value("revenue")),
        }
    )
    return jan_feb.select(
        "code",
        year_of("date").alias("year"),
        col("both").alias("revenue"),
        growth("both", previous_year_value("both")).alias("yoy"),
        previous_month_value("own_yoy").alias("jan_yoy"),
        col("own_yoy").alias("feb_yoy"),
    ).filter(col("revenue").isNotNull())


def compute_period_growth(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by quarter and year, with year-over-year growth for periods complete in both years."""
    quarter = concat(lit("Q"), ceil(month_of("date") / 3).cast("string"))
    period_totals = (
        facts.repartition("code")
        .withColumn("span", explode(array(quarter, lit(FULL_YEAR))))
        .groupBy("code", year_of("date").alias("year"), "span")
        .agg(
            F.sum("revenue").alias("revenue"), count("*").cast("int").alias("n_months")
        )
        .withColumn(
            "complete",
            col("n_months") == when(col("span") == FULL_YEAR, 12).otherwise(3),
        )
    )
    comparable_revenue = when(col("complete"), col("revenue"))
    prior_year_window = (
        Window.partitionBy("code", "span").orderBy("year").rangeBetween(-1, -1)
    )
    return period_totals.withColumn(
        "yoy",
        growth(comparable_revenue, first(comparable_revenue).over(prior_year_window)),
    )


def compute_seasonal_index(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute the median ratio of monthly revenue to that year's mean, per company and calendar month.

    Only years with twelve months of positive revenue are used. Companies need at least ``min_years`` such years.
    """
    year_window = Window.partitionBy("code", year_of("date"))
    return (
        facts.filter(col("revenue") > 0)
        .repartition("code")
        .withColumns(
            {
                "share": col("revenue") / avg("revenue").over(year_window),
                "n_months": count("*").over(year_window),
            }
        )
        .filter(col("n_months") == 12)
        .groupBy("code", month_of("date").alias("month"))
        .agg(median("share").alias("factor"), count("*").cast("int").alias("n_years"))
        .filter(col("n_years") >= min_years)
    )


def fill_gaps(facts: DataFrame) -> DataFrame:
    """Linearly interpolate missing months between each company's first and last, flagging them as ``filled``."""
    segments = with_period_columns(facts).withColumns(
        {
            "rise": lag_rows("revenue", -1) - col("revenue"),
            "distance": coalesce(lag_rows("period", -1) - col("period"), lit(1)),
        }
    )
    offset = col("offset")
    interpolated = col("revenue") + col("rise") * offset / col("distance")
    return segments.withColumn(
        "offset", explode(sequence(lit(0), col("distance") - 1))
    ).select(
        "code",
        period_to_month(col("period") + offset).alias("date"),
        when(offset > 0, interpolated).otherwise(col("revenue")).alias("revenue"),
        (offset > 0).alias("filled"),
    )


def smooth_revenue(facts: DataFrame, alpha: float = 0.5) -> DataFrame:
    """Exponentially smooth revenue, seeded with the first value; ``alpha`` is the weight of the newest value.

    A window function cannot reference its own previous result, so this folds over an array of each company's months.
    """

    def append_smoothed(acc: Column, revenue: Column) -> Column:
        weighted_avg = alpha * revenue + (1 - alpha) * try_element_at(acc, lit(-1))
        return concat(acc, array(coalesce(weighted_avg, revenue)))

    series = facts.groupBy("code").agg(
        sort_array(collect_list(struct("date", "revenue"))).alias("months")
    )
    smoothed = aggregate(
        "months.revenue", array().cast("array<double>"), append_smoothed
    )
    return series.select(
        "code",
        inline(arrays_zip("months.date", "months.revenue", smoothed.alias("smoothed"))),
    )
