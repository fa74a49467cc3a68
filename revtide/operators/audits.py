"""Read-only data quality checks within and across the sources and the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    bitwise_not,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from revtide.functions.months import period_to_month, month_to_period
from revtide.functions.numbers import NTD_PER_STORED_UNIT, growth, median_of_sorted
from revtide.functions.site import DEFAULT_SITE, Site
from revtide.functions.timeline import (
    with_period_columns,
    lag_rows,
    previous_year_value,
)
from revtide.operators.pages import ROW_POSITION
from revtide.operators.planning import get_stored_periods
from revtide.operators.skew import keep_greatest
from revtide.schemas import FACT_KEY

# Maps each growth measure to its (reported percentage, amount, base amount) columns.
REPORTED_GROWTH_COLUMNS = {
    "mom": ("mom_pct", "revenue", "rev_prev_month"),
    "yoy": ("yoy_pct", "revenue", "rev_last_year"),
    "cum_yoy": ("cum_yoy_pct", "cum_revenue", "cum_last_year"),
}

# Maps each filing column that repeats an earlier month's revenue to its lag in months.
PRIOR_REVENUE_LAGS = {"rev_prev_month": 1, "rev_last_year": 12}

# Pages report whole thousands, so amounts that differ by less than this are treated as equal.
AMOUNT_TOLERANCE = 1.0


def find_growth_mismatches(filings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find reported growth rates more than ``tolerance`` percentage points off those recomputed from the same row."""
    measures = (
        struct(
            lit(name).alias("measure"),
            col(reported).alias("reported"),
            growth(amount, base).alias("recomputed"),
        )
        for name, (reported, amount, base) in REPORTED_GROWTH_COLUMNS.items()
    )
    return (
        filings.select(*ROW_POSITION, "date", "code", inline(array(*measures)))
        .filter(F.abs(col("reported") - col("recomputed")) > tolerance)
        .select(*ROW_POSITION, "measure", "date", "code", "reported", "recomputed")
    )


def reconcile_sources(
    page_revenue: DataFrame, api_revenue: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compare the latest page and API revenue for each company and month, and classify the result in ``verdict``."""
    pages = page_revenue.groupBy(*FACT_KEY).agg(
        max_by("revenue", struct("run_id", site.market_rank("market"))).alias(
            "page_value"
        )
    )
    api = api_revenue.groupBy(*FACT_KEY).agg(
        max_by("revenue", struct("run_id", "response_id", "pos")).alias("api_value")
    )
    page_value = col("page_value")
    api_value = col("api_value")
    verdict = (
        when(page_value.isNull(), "api_only")
        .when(api_value.isNull(), "pages_only")
        .when(F.abs(api_value - page_value) < AMOUNT_TOLERANCE, "match")
        .when(
            F.abs(api_value / NTD_PER_STORED_UNIT - page_value) < AMOUNT_TOLERANCE,
            "unit_slip",
        )
        .otherwise("differ")
    )
    joined = pages.join(api, list(FACT_KEY), "full")
    return joined.select(
        "date", "code", page_value, api_value, verdict.alias("verdict")
    )


def find_restated_months(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Find stored revenue that differs from the value reported for that month in the latest subsequent filing."""
    prior_values = (
        struct(
            period_to_month(month_to_period("filing_month") - lag).alias("date"),
            col(name).alias("restated"),
        )
        for name, lag in PRIOR_REVENUE_LAGS.items()
    )
    reported = (
        filings.withColumnRenamed("date", "filing_month")
        .select(
            "code",
            "filing_month",
            "run_id",
            *ROW_POSITION,
            inline(array(*prior_values)),
        )
        .dropna(subset="restated")
    )
    first_fetched = (bitwise_not(name) for name in ROW_POSITION)
    latest = keep_greatest(reported, FACT_KEY, "filing_month", "run_id", *first_fetched)
    return (
        facts.join(latest, list(FACT_KEY))
        .filter(F.abs(col("revenue") - col("restated")) >= AMOUNT_TOLERANCE)
        .select(
            "date", "code", col("revenue").alias("stored"), "restated", "filing_month"
        )
    )


def find_suspected_unit_errors(
    facts: DataFrame, radius: int = 3, min_ratio: float = 200.0
) -> DataFrame:
    """Find revenue at least ``min_ratio`` times the median of the positive values within ``radius`` rows of it."""
    positive_revenue = when(col("revenue") > 0, col("revenue"))
    neighbours = (
        lag_rows(positive_revenue, offset)
        for offset in range(-radius, radius + 1)
        if offset
    )
    return (
        with_period_columns(facts)
        .withColumn("neighbours", array(*neighbours))
        .filter(col("revenue") >= min_ratio * array_min("neighbours"))
        .withColumn("neighbours", sort_array(array_compact("neighbours")))
        .withColumn("baseline", median_of_sorted("neighbours"))
        .filter(
            (size("neighbours") >= 2) & (col("revenue") >= min_ratio * col("baseline"))
        )
        .select(
            *FACT_KEY,
            "revenue",
            "baseline",
            (col("revenue") / col("baseline")).alias("ratio"),
            (col("revenue") / NTD_PER_STORED_UNIT).alias("suggested"),
        )
    )


def compute_repairs(filings: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the rows to correct, with old and new revenue. Restatements take precedence over inferred unit fixes."""
    restated = find_restated_months(filings, facts).select(
        *FACT_KEY, "stored", "restated"
    )
    unit_errors = find_suspected_unit_errors(facts).select(
        *FACT_KEY, col("revenue").alias("inflated"), "suggested"
    )
    return restated.join(unit_errors, list(FACT_KEY), "full").select(
        *FACT_KEY,
        coalesce("stored", "inflated").alias("old_revenue"),
        coalesce("restated", "suggested").alias("new_revenue"),
        when(col("restated").isNotNull(), "restated")
        .otherwise("unit_error")
        .alias("repair"),
    )


def find_series_gaps(facts: DataFrame) -> DataFrame:
    """Find gaps in each company's time series; ``n_market_wide`` counts the months missing for all companies."""
    gaps = (
        with_period_columns(facts)
        .select(
            "code",
            (lag_rows("period", 1) + 1).alias("first"),
            (col("period") - 1).alias("last"),
        )
        .filter(col("first") <= col("last"))
    )
    return gaps.select(
        "code",
        period_to_month("first").alias("gap_start"),
        period_to_month("last").alias("gap_end"),
        (col("last") - col("first") + 1).alias("n_missing"),
        size(array_except(sequence("first", "last"), get_stored_periods(facts))).alias(
            "n_market_wide"
        ),
    )


def find_alignment_drift(facts: DataFrame) -> DataFrame:
    """Find rows whose year-over-year base differs between a 12-row lag and a 12-month calendar lag."""
    observation = struct("date", "revenue")
    return (
        with_period_columns(facts)
        .withColumns(
            {
                "by_rows": lag_rows(observation, 12),
                "by_calendar": previous_year_value(observation),
            }
        )
        .filter(~col("by_rows.date").eqNullSafe(col("by_calendar.date")))
        .select(
            *FACT_KEY,
            col("by_rows.date").alias("row_base"),
            col("by_calendar.date").alias("calendar_base"),
            growth("revenue", "by_rows.revenue").alias("yoy_rows"),
            growth("revenue", "by_calendar.revenue").alias("yoy_calendar"),
        )
    )
