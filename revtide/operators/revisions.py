"""Revision history and point-in-time lookups over the update feed.

Both process each key's updates in order, and a single hot key can hold a third of the feed. To handle this skew,
hot keys are split into slices of consecutive updates. Window functions run within each slice, and a one-row
summary per slice carries state across slice boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from revtide.operators.skew import ROWS_PER_TASK, broadcast_if_small, with_slices
from revtide.operators.updates import UPDATE_ORDER, filter_valid_updates
from revtide.schemas import FACT_KEY


def build_revision_history(
    updates: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Collapse consecutive updates with the same revenue into one row per version, with its validity interval."""
    valid_updates = filter_valid_updates(updates).select(
        *FACT_KEY, *UPDATE_ORDER, "revenue"
    )
    revenue_runs = _group_equal_revenue_runs(
        with_slices(valid_updates, FACT_KEY, UPDATE_ORDER, rows_per_task)
    )
    version_offsets = broadcast_if_small(_compute_version_offsets(revenue_runs))
    versioned_runs = revenue_runs.join(
        version_offsets, [*FACT_KEY, "slice"], "left"
    ).withColumn(
        "own_version",
        (col("stretch") + coalesce("versions_before", lit(0))).cast("int"),
    )

    # Emit each revenue run twice: once for its own version and once to set valid_to on the previous version.
    is_own_version = col("version") == col("own_version")
    return (
        versioned_runs.withColumn(
            "version", explode(array(col("own_version") - 1, "own_version"))
        )
        .filter(col("version") > 0)
        .groupBy("date", "code", "version")
        .agg(
            F.max(when(is_own_version, col("revenue"))).alias("revenue"),
            F.min(when(is_own_version, col("since"))).alias("valid_from"),
            F.min(when(~is_own_version, col("since"))).alias("valid_to"),
            F.sum(when(is_own_version, col("n_updates"))).alias("n_updates"),
        )
    )


def get_revenue_as_of(
    requests: DataFrame, updates: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """For each request, return the latest update for its company's most recent month fetched as of the request time.

    The as-of join is a union followed by a running maximum, which avoids generating request-update pairs.
    """
    update_struct = struct("date", *UPDATE_ORDER, "revenue").alias("figure")
    update_events = filter_valid_updates(updates).select(
        "code", col("fetched_at").alias("at"), update_struct
    )
    events = update_events.unionByName(
        requests.select("code", col("requested_at").alias("at"), "request_id"),
        allowMissingColumns=True,
    )
    # Updates have a null request_id, so they sort before requests with the same timestamp.
    order_cols = ["at", asc_nulls_first("request_id")]
    events = with_slices(
        events, ["code"], [*order_cols, "figure.update_id"], rows_per_task
    )

    slice_window = (
        Window.partitionBy("code", "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_slices_window = (
        Window.partitionBy("code")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_slices_max = (
        events.filter(col("slice") > 0)
        .groupBy("code", "slice")
        .agg(F.max("figure").alias("best"))
        .select(
            "code", "slice", F.max("best").over(prior_slices_window).alias("carried")
        )
    )
    return (
        events.withColumn("known", F.max("figure").over(slice_window))
        .dropna(subset="request_id")
        .join(broadcast_if_small(prior_slices_max), ["code", "slice"], "left")
        .withColumn("known", greatest("known", "carried"))
        .select("request_id", "code", "known.date", "known.revenue", "known.update_id")
    )


def _group_equal_revenue_runs(sliced_updates: DataFrame) -> DataFrame:
    """Group each slice's updates into runs of equal revenue (gaps and islands), numbered from 1.

    Duplicates of an update are adjacent in sort order, so they can be detected with a lag.
    """
    slice_window = Window.partitionBy(*FACT_KEY, "slice").orderBy(*UPDATE_ORDER)
    flagged_updates = sliced_updates.withColumns(
        {
            "is_change": ~lag("revenue").over(slice_window).eqNullSafe(col("revenue")),
            "is_copy": lag("update_id").over(slice_window).eqNullSafe(col("update_id")),
        }
    )
    return (
        flagged_updates.withColumn(
            "stretch",
            count_if("is_change").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*FACT_KEY, "slice", "stretch")
        .agg(
            F.max("revenue").alias("revenue"),
            F.min("fetched_at").alias("since"),
            count_if(~col("is_copy")).alias("n_updates"),
        )
    )


def _compute_version_offsets(revenue_runs: DataFrame) -> DataFrame:
    """For each slice of a hot key, count the versions that ended before its first revenue run.

    That run may continue the last version of the previous slice.
    """
    slice_summaries = (
        revenue_runs.filter(col("slice") > 0)
        .groupBy(*FACT_KEY, "slice")
        .agg(
            count("*").alias("n_stretches"),
            min_by("revenue", "stretch").alias("opening"),
            max_by("revenue", "stretch").alias("closing"),
        )
    )
    key_window = Window.partitionBy(*FACT_KEY).orderBy("slice")
    is_continuation = lag("closing").over(key_window).eqNullSafe(col("opening"))
    version_counts = slice_summaries.withColumn(
        "n_new", col("n_stretches") - is_continuation.cast("int")
    )
    versions_before = F.sum("n_new").over(key_window) - col("n_stretches")
    return version_counts.select(
        *FACT_KEY, "slice", versions_before.alias("versions_before")
    )
