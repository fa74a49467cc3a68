"""Plan which data still needs to be fetched. The current date comes from the data, never from the system clock."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from revtide.functions.months import (
    DEFAULT_START,
    period_to_date,
    latest_due_period,
    is_month,
    period_to_month,
    month_to_period,
    periods_between,
)
from revtide.functions.site import DEFAULT_SITE, Site, listing_url
from revtide.operators.skew import broadcast_if_small, repartition_small_scan, with_rank
from revtide.schemas import API, AUTO, PAGES

# The page source is considered blocked for a run if its first OUTAGE_MONTHS target months all return no rows.
OUTAGE_MONTHS = 3


def get_stored_periods(facts: DataFrame) -> Column:
    """Return the distinct periods in ``facts`` as a scalar subquery. The array is bounded by the number of months."""
    return (
        facts.select("date")
        .distinct()
        .agg(collect_list(month_to_period("date")))
        .scalar()
    )


def plan_runs(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each run's ``source``, ``due`` period, ``stored`` periods and remaining ``targets`` in ascending order.

    A month counts as stored for all companies as soon as any company has a row for it.
    """
    start_period = month_to_period(coalesce("backfill_from", lit(DEFAULT_START)))
    return (
        runs.withColumns(
            {
                "due": latest_due_period("started_at"),
                "stored": get_stored_periods(facts),
            }
        )
        .withColumn(
            "targets", array_except(periods_between(start_period, col("due")), "stored")
        )
        .select(
            "run_id",
            coalesce("source_mode", lit(AUTO)).alias("source"),
            "due",
            "stored",
            "targets",
        )
    )


def filter_runs_with_targets(plans: DataFrame) -> DataFrame:
    """Keep runs with at least one target month. Other runs cannot add a month, so their responses need no parsing."""
    return plans.filter(size("targets") > 0)


def explode_target_months(plans: DataFrame) -> DataFrame:
    """Return one row per run and target month, numbered from 1."""
    return plans.select("run_id", "due", posexplode("targets")).select(
        "run_id",
        period_to_month("col").alias("date"),
        (col("pos") + 1).alias("target_no"),
        period_to_month("due").alias("due_month"),
    )


def get_page_targets(plans: DataFrame) -> DataFrame:
    """Return the target months of runs that can use the page source."""
    return explode_target_months(plans.filter(col("source") != API))


def filter_target_pages(pages: DataFrame, plans: DataFrame) -> DataFrame:
    """Keep only the pages for each run's target months, to avoid parsing the rest."""
    join_keys = ["run_id", "date"]
    return pages.join(
        broadcast_if_small(get_page_targets(plans).select(*join_keys)),
        join_keys,
        "left_semi",
    )


def build_fetch_manifest(plans: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """List every page URL that a downloader may need for each run's target months."""
    listings = get_page_targets(plans).select("run_id", "date", inline(site.listings()))
    url = listing_url("host", "market", "date", "suffix")
    return listings.select(
        "run_id",
        url.alias("url"),
        "date",
        "market",
        "market_rank",
        "host_rank",
        "suffix",
    )


def plan_api_requests(plans: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Plan one API request per run and watchlist code, in watchlist order, starting at the run's first target month.

    There are few pending runs regardless of the company count, so each company row is exploded into one row per run.
    """
    api_plans = plans.filter((col("source") != PAGES) & (size("targets") > 0))
    run_start_dates = api_plans.agg(
        collect_list(
            struct(
                "run_id", period_to_date(array_min("targets"), 1).alias("start_date")
            )
        )
    )
    codes = (
        watchlist.dropna(subset="code")
        .groupBy("code")
        .agg(F.min("entry_no").alias("first_entry"))
    )
    ranked_codes = with_rank(codes, ["first_entry"], name="request_no")
    return ranked_codes.select("*", inline(run_start_dates.scalar())).select(
        "run_id", "code", "request_no", "start_date"
    )


def detect_source_outage(plans: DataFrame, page_revenue: DataFrame) -> DataFrame:
    """For each run and target month, report the row count, consecutive empty targets and whether the run is blocked."""
    row_counts = page_revenue.groupBy("run_id", "date").agg(count("*").alias("n_rows"))
    targets = (
        get_page_targets(plans)
        .join(row_counts, ["run_id", "date"], "left")
        .fillna(0, ["n_rows"])
    )
    run_window = Window.partitionBy("run_id")
    last_non_empty_target = F.max(
        when(col("n_rows") > 0, col("target_no")).otherwise(0)
    ).over(run_window.orderBy("target_no"))
    streaks = targets.withColumn(
        "empty_streak", col("target_no") - last_non_empty_target
    )
    is_outage = (col("target_no") == OUTAGE_MONTHS) & (
        col("empty_streak") == OUTAGE_MONTHS
    )
    return streaks.select(
        "run_id",
        "date",
        "n_rows",
        "empty_streak",
        bool_or(is_outage).over(run_window).alias("blocked"),
    )


def build_month_spine(requests: DataFrame) -> DataFrame:
    """Expand each backfill request into the months due at request time. A malformed start month produces no rows."""
    start_month = coalesce("start_month", lit(DEFAULT_START))
    valid_requests = (
        repartition_small_scan(requests, "backfill_id")
        .filter(is_month(start_month))
        .withColumn("due", latest_due_period("requested_on"))
    )
    return valid_requests.select(
        "*", posexplode(periods_between(month_to_period(start_month), col("due")))
    ).select(
        "backfill_id",
        period_to_month("col").alias("date"),
        "code",
        (col("pos") + 1).alias("month_no"),
        period_to_month("due").alias("due_month"),
    )


def find_missing_company_months(
    watchlist: DataFrame,
    facts: DataFrame,
    runs: DataFrame,
    start_month: str = DEFAULT_START,
) -> DataFrame:
    """Find the missing months for each watchlist company, up to the month due as of the latest run.

    ``month_closed`` flags months that other companies have filed, which month-level collection never refetches.
    """
    filed_periods = (
        facts.filter(col("date") >= start_month)
        .groupBy("code")
        .agg(collect_list(month_to_period("date")).alias("filed"))
    )
    companies = (
        watchlist.select("code").dropna().distinct().join(filed_periods, "code", "left")
    )
    expected_periods = periods_between(
        month_to_period(lit(start_month)),
        runs.agg(latest_due_period(F.max("started_at"))).scalar(),
    )
    missing_periods = companies.withColumn(
        "period", explode(array_except(expected_periods, coalesce("filed", array())))
    )
    is_closed = array_contains(get_stored_periods(facts), col("period"))
    return missing_periods.select(
        "code", period_to_month("period").alias("date"), is_closed.alias("month_closed")
    )
