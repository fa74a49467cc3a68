"""Decide which records each collector run contributes to the store.

A run's decision depends on earlier runs only through the set of months they have filled. The landed data for any
number of runs is therefore parsed in one pass and aggregated into a small summary of available periods per run.
Decisions are made on these summaries, then joined back to select the matching records.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_max,
    array_min,
    arrays_overlap,
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from revtide.functions.companies import is_company_code
from revtide.functions.months import period_to_month, month_to_period
from revtide.functions.site import DEFAULT_SITE, Site
from revtide.operators.answers import extract_api_revenue
from revtide.operators.pages import (
    FETCH_ORDER,
    select_preferred_host_rows,
    filter_usable_pages,
)
from revtide.operators.planning import OUTAGE_MONTHS, filter_target_pages
from revtide.operators.skew import (
    broadcast_if_small,
    partition_by_row_count,
    keep_least,
)
from revtide.operators.watchlist import enrich
from revtide.schemas import API, FACT_COLUMNS, FACT_KEY, PAGES
from revtide.session import run_concurrently
from revtide.sources.tables import empty_table
from revtide.sources.workspace import materialize

CANDIDATE_SCHEMA = (
    "run_id bigint, origin string, date string, code string, name_zh string, market string, revenue double, "
    "host_rank int, suffix string, page_id bigint, table_idx int, row_idx int, response_id bigint, pos int"
)
DECISION_SCHEMA = "struct<run_id bigint, n_targets int, blocked boolean, origin string, periods array<int>>"

# Deduplication requires a sort, and one input split of compressed responses can expand to many millions of rows.
CANDIDATES_PER_TASK = 250_000


@dataclass(frozen=True)
class Landing:
    """Raw tables landed by the downloader, with their parsing options. Unused sources are None."""

    runs: DataFrame
    raw_pages: DataFrame | None
    raw_api: DataFrame | None
    watchlist: DataFrame
    site: Site = DEFAULT_SITE
    api_in_plain_ntd: bool | None = None

    def of_runs(self, condition: Column) -> "Landing":
        """Return a copy with the runs and their responses filtered by a condition on ``run_id``."""
        tables = {
            "runs": self.runs,
            "raw_pages": self.raw_pages,
            "raw_api": self.raw_api,
        }
        return replace(
            self,
            **{
                name: table.filter(condition)
                for name, table in tables.items()
                if table is not None
            },
        )


def build_candidates(
    landing: Landing, plans: DataFrame, all_companies: bool = False
) -> DataFrame:
    """Build enriched candidate records for the planned runs, deduplicated by run, origin, month and company.

    For pages, keep the first fetched row of the last market; for the API, keep the last record.
    Only ``admitted`` rows may be stored, but the others are retained to show that the page source was available.
    """
    spark = plans.sparkSession
    from_pages, from_api = run_concurrently(
        spark,
        lambda: _get_page_candidates(landing, plans),
        lambda: _get_api_candidates(landing, plans),
    )
    candidates = from_pages.unionByName(from_api, allowMissingColumns=True)
    chunks = partition_by_row_count(candidates, ["code"], CANDIDATES_PER_TASK)
    precedence = (
        -landing.site.market_rank("market"),
        *FETCH_ORDER,
        bitwise_not("response_id"),
        -col("pos"),
    )
    deduplicated = (
        keep_least(chunk, [*FACT_KEY, "run_id", "origin"], *precedence)
        for chunk in chunks
    )
    # Join the watchlist before the union so that the candidates' existing partitioning is reused.
    enriched = reduce(
        DataFrame.union, (enrich(chunk, landing.watchlist) for chunk in deduplicated)
    )
    is_eligible = is_company_code("code") if all_companies else col("watched")
    return materialize(
        enriched.select(
            "run_id", *FACT_COLUMNS, "origin", is_eligible.alias("admitted")
        )
    )


def with_available_periods(plans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add to each plan the periods ``listed`` on its pages and the periods with eligible candidates per source."""
    months = candidates.groupBy("run_id", "origin", "date").agg(
        bool_or("admitted").alias("admitted")
    )
    is_page_source = col("origin") == PAGES
    conditions = {
        "listed": is_page_source,
        "from_pages": is_page_source & col("admitted"),
        "from_api": ~is_page_source & col("admitted"),
    }
    run_periods = months.groupBy("run_id").agg(
        *(
            collect_list(when(condition, month_to_period("date"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    coalesced_cols = {name: coalesce(name, array()) for name in conditions}
    return plans.join(run_periods, "run_id", "left").withColumns(coalesced_cols)


def decide_runs_independently(run_periods: DataFrame) -> DataFrame:
    """Compute each run's decision against the current store, ignoring other pending runs."""
    return run_periods.select(
        _decide_run(struct(*run_periods.columns), filled=array()).alias("run")
    ).select("run.*")


def decide_runs_sequentially(run_periods: DataFrame) -> DataFrame:
    """Compute each run's decision in order, accounting for the periods filled by earlier runs.

    This step is inherently sequential, but it processes only one row of periods per pending run, not company rows.
    """

    def append_decision(acc: Column, run: Column) -> Column:
        return concat(acc, array(_decide_run(run, filled=flatten(acc["periods"]))))

    runs = sort_array(collect_list(struct(*run_periods.columns)))
    decisions = aggregate(
        "runs", array().cast(f"array<{DECISION_SCHEMA}>"), append_decision
    )
    return run_periods.agg(runs.alias("runs")).select(inline(decisions))


def select_decided_revenue(candidates: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the eligible candidates that match the origin and months in each run's decision."""
    months = decisions.select("run_id", "origin", explode("periods").alias("period"))
    return _filter_eligible_candidates(
        candidates,
        months.select("run_id", "origin", period_to_month("period").alias("date")),
    )


def select_preferred_revenue(candidates: DataFrame) -> DataFrame:
    """Return each run's eligible page rows, or its API rows if it has none, regardless of what is already stored."""
    origin = when(bool_or(col("origin") == PAGES), PAGES).otherwise(API)
    return _filter_eligible_candidates(
        candidates,
        candidates.filter("admitted").groupBy("run_id").agg(origin.alias("origin")),
    )


def deduplicate_across_runs(
    revenue: DataFrame, keep_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Keep one row per company and month: the first run's with ``keep_least``, the last's with ``keep_greatest``."""
    chunks = partition_by_row_count(revenue, FACT_KEY, CANDIDATES_PER_TASK)
    return reduce(
        DataFrame.union, (keep_fn(chunk, FACT_KEY, "run_id") for chunk in chunks)
    )


def describe_decisions(decisions: DataFrame) -> DataFrame:
    """Summarize each run's decision: the number of target months, the selected source and the selected months."""
    return decisions.select(
        "run_id",
        "n_targets",
        "blocked",
        "origin",
        size("periods").alias("n_months"),
        period_to_month(array_min("periods")).alias("first_month"),
        period_to_month(array_max("periods")).alias("last_month"),
    )


def _decide_run(run: Column, filled: Column) -> Column:
    """Choose a run's origin and periods, given the periods already ``filled`` by earlier pending runs.

    Pages are used only for target months, and are skipped entirely if the first targets returned no rows. The API is
    the fallback when pages yield nothing, and may fill any missing month, even one before the run's start month.
    """
    targets = array_except(run["targets"], filled)
    blocked = (
        (run["source"] != API)
        & (size(targets) >= OUTAGE_MONTHS)
        & ~arrays_overlap(F.slice(targets, 1, OUTAGE_MONTHS), run["listed"])
    )
    page_periods = array_intersect(run["from_pages"], targets)
    api_periods = array_except(run["from_api"], filled)
    uses_pages = ~blocked & (size(page_periods) > 0)
    uses_api = (size(targets) > 0) & (size(api_periods) > 0)
    return struct(
        run["run_id"].alias("run_id"),
        size(targets).alias("n_targets"),
        blocked.alias("blocked"),
        when(uses_pages, PAGES).when(uses_api, API).alias("origin"),
        when(uses_pages, page_periods)
        .when(uses_api, api_periods)
        .otherwise(array())
        .alias("periods"),
    )


def _filter_eligible_candidates(candidates: DataFrame, choices: DataFrame) -> DataFrame:
    eligible = candidates.filter("admitted").drop("admitted")
    return eligible.join(
        broadcast_if_small(choices), choices.columns, "left_semi"
    ).select(*eligible.columns)


def _get_page_candidates(landing: Landing, plans: DataFrame) -> DataFrame:
    """Return the page rows for each run's target months."""
    if landing.raw_pages is None:
        return empty_table(plans.sparkSession, CANDIDATE_SCHEMA)
    pages = filter_target_pages(
        filter_usable_pages(landing.raw_pages, landing.site), plans
    )
    return select_preferred_host_rows(pages).withColumn("origin", lit(PAGES))


def _get_api_candidates(landing: Landing, plans: DataFrame) -> DataFrame:
    """Return the API records of runs that may use the API, for months that are due and not yet stored."""
    if landing.raw_api is None:
        return empty_table(plans.sparkSession, CANDIDATE_SCHEMA)
    api_runs = broadcast_if_small(
        plans.filter(col("source") != PAGES).select(
            "run_id", period_to_month("due").alias("due")
        )
    )
    # All plans list the same stored months, and there is at most one row per month, so this is safe to broadcast.
    stored_months = (
        plans.limit(1)
        .select(explode("stored"))
        .select(period_to_month("col").alias("date"))
    )
    return (
        extract_api_revenue(
            landing.raw_api.join(api_runs, "run_id", "left_semi"),
            landing.api_in_plain_ntd,
        )
        .join(broadcast(stored_months), "date", "left_anti")
        .join(api_runs, "run_id")
        .filter(col("date") <= col("due"))
        .drop("due", "rescaled")
        .withColumn("origin", lit(API))
    )
