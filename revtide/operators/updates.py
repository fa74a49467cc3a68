"""Operators on the update feed: individual revenue records polled from the sources.

Each company-month is polled many times, and the feed may be heavily skewed toward one company. Operators therefore
pre-aggregate by company and month within each task before any shuffle or join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from revtide.functions.companies import is_company_code
from revtide.functions.months import (
    DEADLINE_DAY,
    period_to_date,
    latest_due_period,
    is_month,
    month_to_period,
    date_to_period,
)
from revtide.functions.numbers import is_finite
from revtide.operators.skew import (
    find_hot_keys,
    salted_join_with_hot_keys,
    keep_greatest,
    keep_least,
    lookup_join,
)
from revtide.operators.watchlist import enrich
from revtide.schemas import API, FACT_COLUMNS, FACT_KEY

UPDATE_ORDER = ("fetched_at", "update_id")
ALL_ORIGINS = "all"


def invalid_reason() -> Column:
    """Return the reason an update fails validation, or null if it is valid."""
    return (
        when(~is_company_code("code"), "bad_code")
        .when(~is_month("date"), "bad_date")
        .when(~is_finite("revenue"), "bad_revenue")
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    return updates.filter(
        is_finite("revenue") & is_company_code("code") & is_month("date")
    )


def validate_and_deduplicate(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per company-month and each invalid update once with its ``reason``, in one pass."""
    validated = updates.withColumn("reason", invalid_reason())
    validated = validated.withColumn(
        "invalid_id", when(col("reason").isNotNull(), col("update_id"))
    )
    return keep_greatest(validated, [*FACT_KEY, "invalid_id"], *UPDATE_ORDER).drop(
        "invalid_id"
    )


def updates_to_facts(updates: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Convert the updates of watched companies to fact rows. Expects at most one update per company and month."""
    return (
        enrich(updates, watchlist)
        .filter("watched")
        .select(*FACT_COLUMNS, *UPDATE_ORDER)
    )


def get_latest_facts(updates: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the latest valid update for each watched company and month as a fact row."""
    return updates_to_facts(
        keep_greatest(filter_valid_updates(updates), FACT_KEY, *UPDATE_ORDER), watchlist
    )


def get_first_updates(updates: DataFrame) -> DataFrame:
    """Return the earliest valid update for each company and month."""
    valid_updates = filter_valid_updates(updates).select(
        *FACT_KEY, *UPDATE_ORDER, "origin", "revenue"
    )
    return keep_least(valid_updates, FACT_KEY, *UPDATE_ORDER).withColumnRenamed(
        "fetched_at", "first_seen_at"
    )


def find_new_record_highs(updates: DataFrame, stored_highs: DataFrame) -> DataFrame:
    """Find months after a company's last stored month in which an update matches or exceeds its stored high."""
    monthly_max = (
        filter_valid_updates(updates)
        .groupBy(*FACT_KEY)
        .agg(F.max("revenue").alias("revenue"))
    )
    is_record_high = (month_to_period("date") > col("last_period")) & (
        col("revenue") >= col("stored_high")
    )
    return (
        monthly_max.join(stored_highs, "code")
        .filter(is_record_high)
        .select(*FACT_KEY, "stored_high")
    )


def classify_updates(
    updates: DataFrame, watchlist: DataFrame, facts: DataFrame
) -> DataFrame:
    """Classify each update by how a merge would treat it, comparing it to the store independently of the others."""
    watched_codes = (
        watchlist.filter(is_company_code("code"))
        .select("code", lit(True).alias("watched"))
        .distinct()
    )
    # Safe to broadcast: there are at most 120,000 distinct months.
    stored_months = broadcast(
        facts.select("date", lit(True).alias("month_stored")).distinct()
    )
    precheck_verdict = coalesce(
        invalid_reason(),
        when(col("watched").isNull(), "unwatched")
        .when(month_to_period("date") > latest_due_period("fetched_at"), "not_due")
        .when(col("month_stored").isNull(), "new_month"),
    )
    prechecked = (
        lookup_join(updates, watched_codes, ["code"], row_id="update_id", how="left")
        .join(stored_months, "date", "left")
        .select(
            "update_id", "date", "code", "revenue", precheck_verdict.alias("verdict")
        )
    )
    classified = prechecked.dropna(subset="verdict")
    unclassified = prechecked.filter(col("verdict").isNull())
    # Force a sort-merge join: the store compresses so well that Spark would otherwise broadcast millions of rows.
    stored_revenue = facts.select(*FACT_KEY, col("revenue").alias("stored")).hint(
        "merge"
    )
    comparison_verdict = (
        when(col("stored").isNull(), "late_filer")
        .when(col("stored") != col("revenue"), "correction")
        .otherwise("unchanged")
    )
    joined = salted_join_with_hot_keys(
        unclassified,
        stored_revenue,
        FACT_KEY,
        "update_id",
        find_hot_keys(updates, FACT_KEY),
        how="left",
    )
    return (
        classified.drop("revenue")
        .union(joined.select("update_id", "date", "code", comparison_verdict))
        .distinct()
    )


def compute_late_filer_loss(
    updates: DataFrame, watchlist: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarize, per stored month, the watched companies and corrections that are in the feed but not the store."""
    valid_updates = filter_valid_updates(updates).select(
        *FACT_KEY, *UPDATE_ORDER, col("revenue").alias("latest")
    )
    latest_updates = keep_greatest(valid_updates, FACT_KEY, *UPDATE_ORDER).join(
        watchlist.select("code").distinct(), "code"
    )
    missed_revenue = when(col("revenue").isNull(), col("latest"))
    return (
        facts.join(latest_updates, list(FACT_KEY), "full")
        .groupBy("date")
        .agg(
            count("revenue").alias("n_stored"),
            F.sum("revenue").alias("stored_revenue"),
            count(missed_revenue).alias("n_missed"),
            coalesce(F.sum(missed_revenue), lit(0.0)).alias("missed_revenue"),
            count_if(col("revenue") != col("latest")).alias("n_corrected"),
        )
        .filter(col("n_stored") > 0)
    )


def compute_filing_punctuality(updates: DataFrame) -> DataFrame:
    """Compute, per company, the number of months first seen after the deadline and the maximum delay in days.

    Months that were due before the feed started are excluded, since their filing time is unknown. They are nulled
    out instead of filtered, which lets Spark reuse one shuffle of the feed for both branches of the plan.
    """
    first_seen = (
        filter_valid_updates(updates)
        .groupBy(*FACT_KEY)
        .agg(F.min("fetched_at").alias("first_seen"))
    )
    feed_start = first_seen.agg(date_to_period(F.min("first_seen"))).scalar()
    filing_period = month_to_period("date") + 1
    days_late = greatest(
        datediff("first_seen", period_to_date(filing_period, DEADLINE_DAY)), lit(0)
    )
    return (
        first_seen.withColumn("days_late", when(filing_period >= feed_start, days_late))
        .groupBy("code")
        .agg(
            count("days_late").alias("n_months"),
            count_if(col("days_late") > 0).alias("n_late"),
            F.max("days_late").alias("max_days_late"),
        )
        .filter(col("n_months") > 0)
    )


def get_daily_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct valid updates with only the columns that ``accumulate_daily_progress`` needs."""
    fetch_day = col("fetched_at").cast("date").alias("fetch_day")
    return (
        filter_valid_updates(updates)
        .select(fetch_day, "update_id", "date", "code", "origin")
        .distinct()
    )


def accumulate_daily_progress(
    new_updates: DataFrame, processed_updates: DataFrame, totals: DataFrame
) -> DataFrame:
    """Add ``new_updates`` to the running ``totals`` of updates and companies per fetch day and revenue month.

    A company is counted only if it does not already appear in ``processed_updates`` for that day and month.
    """
    group_keys = ["fetch_day", "date", "code"]
    api_count = count_if(col("origin") == API)
    new_counts = new_updates.groupBy(*group_keys).agg(
        count("*").alias("n_updates"), api_count.alias("n_api")
    )
    seen_companies = processed_updates.select(
        *group_keys, lit(0).alias("n_companies")
    ).distinct()
    increments = (
        new_counts.join(seen_companies, group_keys, "left")
        .fillna(1, ["n_companies"])
        .drop("code")
    )
    sums = (F.sum(name).alias(name) for name in ("n_updates", "n_api", "n_companies"))
    return increments.unionByName(totals).groupBy("fetch_day", "date").agg(*sums)


def estimate_coverage(updates: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count valid rows and estimate distinct companies per month and origin, with a rollup across origins.

    The theta sketch keeps the ``2 ** precision_bits`` smallest hashes. It is exact up to that many companies, has
    about 0.8% error beyond that at the default precision, and is unaffected by row order or duplicates.
    """
    origin_sketches = (
        filter_valid_updates(updates)
        .groupBy("date", "origin")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("code", precision_bits).alias("codes"),
        )
    )
    return (
        origin_sketches.withColumn("origin", explode(array("origin", lit(ALL_ORIGINS))))
        .groupBy("date", "origin")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            theta_sketch_estimate(theta_union_agg("codes", precision_bits)).alias(
                "n_companies"
            ),
        )
    )


def find_frequent_codes(updates: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the codes that account for at least ``min_share`` of the feed, considering only rows with a valid code.

    Counts are exact: with at most 1,110,000 valid codes, per-task memory is bounded without a sketch.
    """
    counts = (
        updates.filter(is_company_code("code"))
        .groupBy("code")
        .agg(count("*").alias("n_rows"))
    )
    with_total = counts.withColumn("total_rows", counts.agg(F.sum("n_rows")).scalar())
    return with_total.filter(try_divide("n_rows", "total_rows") >= min_share)
