"""Validate per-company backfill requests, select the requested months and report the outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    exists,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from revtide.functions.months import (
    DEFAULT_START,
    latest_due_period,
    is_month,
    month_to_period,
)
from revtide.operators.skew import lookup_join, salted_join
from revtide.schemas import FACT_KEY


def validate_requests(requests: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each request with the ``first`` and ``last`` period of its range.

    ``first`` is null if the request is rejected because its code isn't on the watchlist or its start month is invalid.
    """
    watched = watchlist.select("code", lit(True).alias("watched")).distinct()
    start = coalesce("start_month", lit(DEFAULT_START))
    return lookup_join(
        requests, watched, ["code"], row_id="backfill_id", how="left"
    ).select(
        "backfill_id",
        "code",
        when(col("watched") & is_month(start), month_to_period(start)).alias("first"),
        latest_due_period("requested_on").alias("last"),
    )


def filter_requested_revenue(
    revenue: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    """Keep rows within any requested range. A company's requests are merged into one range per due month."""
    spans = validated_requests.groupBy("code", "last").agg(
        F.min("first").alias("first")
    )
    company_spans = spans.groupBy("code").agg(
        collect_list(struct("first", "last")).alias("spans")
    )
    is_requested = exists(
        "spans",
        lambda span: month_to_period("date").between(span["first"], span["last"]),
    )
    return (
        revenue.join(company_spans.hint("merge"), "code")
        .filter(is_requested)
        .drop("spans")
    )


def build_backfill_report(
    validated_requests: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count each request's months that were stored in ``before``, newly loaded in ``after``, or are still missing."""
    # Force a sort-merge join: the store compresses so well that Spark would otherwise broadcast millions of rows.
    existing_keys = before.select(*FACT_KEY, lit(True).alias("was_stored")).hint(
        "merge"
    )
    month = struct(
        month_to_period("date").alias("period"),
        col("was_stored").isNull().alias("is_loaded"),
        "revenue",
    )
    company_months = (
        after.join(existing_keys, list(FACT_KEY), "left")
        .groupBy("code")
        .agg(sort_array(collect_list(month)))
    )

    def filter_months(is_loaded: bool) -> Column:
        def is_match(month: Column) -> Column:
            return month["period"].between(col("first"), col("last")) & (
                month["is_loaded"] == is_loaded
            )

        return F.filter(coalesce("months", array()), is_match)

    request_stats = salted_join(
        validated_requests,
        company_months.toDF("code", "months"),
        ["code"],
        "backfill_id",
        "left",
    ).withColumns(
        {
            "n_wanted": greatest(col("last") - col("first") + 1, lit(0)).cast("bigint"),
            "n_stored": size(filter_months(is_loaded=False)).cast("bigint"),
            "n_loaded": size(filter_months(is_loaded=True)).cast("bigint"),
            "loaded_revenue": aggregate(
                filter_months(is_loaded=True)["revenue"],
                lit(0.0),
                lambda acc, x: acc + x,
            ),
        }
    )
    outcome = (
        when(col("first").isNull(), "rejected")
        .when(col("n_stored") == col("n_wanted"), "up_to_date")
        .when(col("n_loaded") == 0, "no_data")
        .otherwise("loaded")
    )
    n_missing = col("n_wanted") - col("n_stored") - col("n_loaded")
    count_cols = ("n_wanted", "n_stored", "n_loaded", n_missing.alias("n_missing"))
    return request_stats.select(
        "backfill_id", "code", outcome.alias("outcome"), *count_cols, "loaded_revenue"
    )
