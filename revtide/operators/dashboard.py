"""Dashboard tables: company lists, KPI cards, charts and published time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lpad,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from revtide.functions.companies import (
    FAVORITES_GROUP,
    display_name,
    group_name_for_rank,
    group_rank,
    ticker,
)
from revtide.functions.months import month_of, period_to_month, year_of
from revtide.functions.numbers import (
    change_direction,
    round_to_tenths,
    round_to_bigint,
    unit_divisor,
    unit_label,
)
from revtide.functions.text import null_to_empty
from revtide.functions.timeline import (
    is_last_row,
    latest_month,
    last_row_value,
    company_window,
)
from revtide.operators.companies import get_latest_rows
from revtide.operators.metrics import with_metrics
from revtide.operators.rankings import order_by_revenue_desc
from revtide.operators.skew import lookup_join, salted_join, with_rank
from revtide.sources.workspace import materialize

# Approximate years of history per company, used to estimate the fan-out of joins that return a series per request.
TYPICAL_YEARS = 15

RECENT_MONTHS = 24

LIST_ENTRY_COLUMNS = ("display_name", "last_date", "yoy", "is_new")


def build_company_listing(facts: DataFrame) -> DataFrame:
    """Rank companies by descending revenue within each sector group. ``is_new`` flags filers of the latest month."""
    ranked = with_rank(
        _build_list_entries(facts),
        order_by_revenue_desc(),
        within=["group_rank"],
        name="list_rank",
    )
    return ranked.select(
        "code",
        group_name_for_rank("group_rank").alias("sector_group"),
        "group_rank",
        "list_rank",
        *LIST_ENTRY_COLUMNS,
    )


def build_favorites_listing(favorites: DataFrame, facts: DataFrame) -> DataFrame:
    """Rank each viewer's favorite companies by descending revenue. Codes missing from ``facts`` are ignored."""
    distinct_favorites = favorites.select("viewer_id", "code").distinct()
    favorite_entries = salted_join(
        distinct_favorites,
        _build_list_entries(facts).drop("group_rank"),
        ["code"],
        row_id="viewer_id",
    )
    ranked = with_rank(
        favorite_entries,
        order_by_revenue_desc(),
        within=["viewer_id"],
        name="list_rank",
        size="n_favorites",
    )
    return ranked.select(
        "viewer_id", "code", "list_rank", "n_favorites", *LIST_ENTRY_COLUMNS
    )


def build_grouped_listing(facts: DataFrame, favorites: DataFrame) -> DataFrame:
    """Build the full sidebar for one set of favorites, which are also listed in a leading group with rank 0."""
    ranked = with_rank(
        _build_sidebar_entries(facts, favorites),
        order_by_revenue_desc(),
        ["group_rank"],
        "list_rank",
        "n_companies",
    )
    return ranked.select(
        "group_rank",
        _group_heading().alias("heading"),
        "n_companies",
        "list_rank",
        "code",
        *LIST_ENTRY_COLUMNS,
    )


def build_viewer_sidebar(
    facts: DataFrame, favorites: DataFrame, viewer_id: int | None
) -> DataFrame:
    """Build one viewer's sidebar in display order: favorites first, then each sector group with favorites flagged."""
    viewer_id_col = lit(viewer_id).cast("bigint")
    entries = _build_sidebar_entries(
        facts, favorites.filter(col("viewer_id") == viewer_id_col)
    )
    ranked = with_rank(
        entries, order_by_revenue_desc(), ["group_rank"], "list_rank", "n_in_group"
    )
    # Safe to collect: one row per group, and there are at most seven groups.
    group_sizes = ranked.groupBy("group_rank").count().collect()
    group_offset = sum(
        when(col("group_rank") > rank, size).otherwise(0) for rank, size in group_sizes
    )
    return ranked.select(
        viewer_id_col.alias("viewer_id"),
        _group_heading().alias("sector_group"),
        "code",
        (col("list_rank") + group_offset).alias("position"),
        "group_rank",
        "list_rank",
        "n_in_group",
        col("star").isNotNull().alias("starred"),
        "display_name",
        "yoy",
        "is_new",
    )


def find_viewer_with_most_favorites(
    favorites: DataFrame, facts: DataFrame
) -> int | None:
    """Return the id of the viewer with the most favorites in ``facts``, or None. Ties go to the lowest id."""
    distinct_favorites = favorites.select("viewer_id", "code").distinct()
    matched_favorites = lookup_join(
        distinct_favorites,
        facts.select("code").distinct(),
        ["code"],
        row_id="viewer_id",
    )
    top_viewer = (
        matched_favorites.groupBy("viewer_id")
        .count()
        .orderBy(desc("count"), "viewer_id")
        .first()
    )
    return top_viewer and top_viewer["viewer_id"]


def get_latest_kpis(facts: DataFrame) -> DataFrame:
    """Return the KPI card metrics for each company's last reported month, with the direction of each growth rate."""
    growth_cols = ("yoy", "mom", "cum_yoy", "ttm_yoy")
    metric_cols = ("revenue", "yoy", "mom", "cum_yoy", "ttm", "ttm_yoy", "record")
    direction_cols = (
        change_direction(name).alias(f"{name}_dir") for name in growth_cols
    )
    return _get_latest_metrics(facts).select(
        "code", "date", *metric_cols, *direction_cols
    )


def get_recent_months(facts: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Return the metrics for each company's most recent reported months. ``recency`` is 1 for the latest."""
    return _get_recent_metrics(facts, months).drop("ttm_yoy")


def build_card_and_table_views(
    requests: DataFrame, facts: DataFrame, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return the most recent reported months for each request, scaled to the requested unit.

    The latest row also populates the KPI cards and is the only one with ``ttm_yoy``.
    """
    unit_cols = (
        unit_divisor("unit").alias("divisor"),
        unit_label("unit").alias("unit_label"),
    )
    valid_requests = requests.select("request_id", "code", *unit_cols).dropna(
        subset="divisor"
    )
    views = salted_join(
        valid_requests,
        _get_recent_metrics(facts, months),
        ["code"],
        row_id="request_id",
        fan_out=months,
    )
    display_cols = {name: col(name) / col("divisor") for name in ("revenue", "ttm")}
    display_cols["ttm_yoy"] = when(col("recency") == 1, col("ttm_yoy"))
    metric_cols = ("revenue", "yoy", "mom", "cum_yoy", "ttm", "ttm_yoy", "record")
    return views.withColumns(display_cols).select(
        "request_id", "date", "code", "recency", "unit_label", *metric_cols
    )


def get_available_years(facts: DataFrame) -> DataFrame:
    """Return the available chart start years for each company."""
    years = facts.groupBy("code", year_of("date").alias("year")).agg(
        count("*").cast("int").alias("n_months")
    )
    return years.select(
        "code",
        "year",
        period_to_month(col("year") * 12).alias("start_month"),
        "n_months",
    )


def lookup_companies(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the page heading fields for each view request whose company exists in ``facts``."""
    headings = get_latest_rows(facts, "name_ko", "name_zh", "market", "sector").select(
        "code",
        display_name("name_ko", "name_zh").alias("display_name"),
        null_to_empty("name_zh").alias("name_zh"),
        ticker("code", "market").alias("ticker"),
        null_to_empty("sector").alias("sector"),
        "last_date",
    )
    matched_requests = salted_join(
        requests.select("request_id", "code"), headings, ["code"], row_id="request_id"
    )
    return matched_requests.select("request_id", *headings.columns)


def build_trend_views(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Build each request's trend chart, filtered by start month and scaled by unit. Metrics use the full history."""
    series = with_metrics(facts).select(
        "code",
        "date",
        "revenue",
        "ma3",
        "yoy",
        "record",
        last_row_value("date").alias("last_date"),
    )
    views = _join_requests_to_series(
        requests, series, fan_out=12 * TYPICAL_YEARS
    ).filter(col("date") >= col("shown_from"))
    scaled_amounts = (
        (col(name) / col("divisor")).alias(name) for name in ("revenue", "ma3")
    )
    return views.select("request_id", "date", "code", *scaled_amounts, "yoy", "record")


def build_seasonality_views(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Pivot each request's revenue by year into months ``m01`` to ``m12``, filtered and scaled like its trend chart.

    The facts are pivoted once per company before the join, not once per request.
    """
    months = {f"{month:02d}": month for month in range(1, 13)}
    pivoted = (
        facts.groupBy("code", substring("date", 1, 4).alias("year"))
        .agg(
            F.max(month_of("date")).alias("last_month"),
            *(
                F.max(when(month_of("date") == month, col("revenue"))).alias(mm)
                for mm, month in months.items()
            ),
        )
        .withColumn(
            "year_end",
            concat_ws("-", "year", lpad(col("last_month").cast("string"), 2, "0")),
        )
        .withColumn("last_date", F.max("year_end").over(Window.partitionBy("code")))
    )

    def display_revenue(mm: str) -> Column:
        return when(
            concat("year", lit(f"-{mm}")) >= col("shown_from"), col(mm) / col("divisor")
        )

    views = _join_requests_to_series(requests, pivoted, fan_out=TYPICAL_YEARS).filter(
        col("year_end") >= col("shown_from")
    )
    return views.select(
        "request_id",
        col("year").cast("int"),
        "code",
        *(display_revenue(mm).alias(f"m{mm}") for mm in months),
    )


def build_company_series(facts: DataFrame) -> DataFrame:
    """Build one document per company with its current attributes, revenue rank and metrics as parallel arrays.

    Amounts are rounded to integers and percentages to one decimal. Months are collected as structs because
    ``collect_list`` on a plain column drops nulls, which would misalign the arrays.
    """
    attribute_cols = ("name_ko", "name_zh", "market", "sector")
    array_fields = {
        "dates": col("date"),
        "revenue": round_to_bigint("revenue"),
        "yoy": round_to_tenths("yoy"),
        "mom": round_to_tenths("mom"),
        "ma3": round_to_bigint("ma3"),
        "ttm": round_to_bigint("ttm"),
        "cum_yoy": round_to_tenths("cum_yoy"),
        "record": col("record"),
    }
    month_struct = struct(*(value.alias(name) for name, value in array_fields.items()))
    last_row = max_by(struct("revenue", *attribute_cols), "yyyymm").alias("last_row")
    series = (
        with_metrics(facts)
        .groupBy("code")
        .agg(sort_array(collect_list(month_struct)).alias("months"), last_row)
    )
    # Materialize first: ranking samples its input before sorting, which would compute the metrics twice.
    companies = materialize(series.select("code", "months", "last_row.*"))
    return with_rank(companies, order_by_revenue_desc(), name="company_rank").select(
        "code",
        "company_rank",
        *(null_to_empty(name).alias(name) for name in attribute_cols),
        *(col("months")[name].alias(name) for name in array_fields),
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Explode company documents into one row per company and array position ``pos``."""
    metric_cols = ("revenue", "yoy", "mom", "ma3", "ttm", "cum_yoy", "record")
    company_cols = ("company_rank", "name_ko", "name_zh", "market", "sector")
    exploded = series.select(
        "code",
        *company_cols,
        posexplode(arrays_zip(col("dates").alias("date"), *metric_cols)),
    )
    return exploded.select("code", "pos", *company_cols, "col.*")


def _get_latest_metrics(facts: DataFrame) -> DataFrame:
    return with_metrics(facts).withColumn("is_last", is_last_row()).filter("is_last")


def _get_recent_metrics(facts: DataFrame, months: int) -> DataFrame:
    return (
        with_metrics(facts)
        .withColumn("place", row_number().over(company_window()))
        .withColumn("recency", last_row_value("place") - col("place") + 1)
        .filter(col("recency") <= months)
        .select(
            "code",
            "date",
            "recency",
            "revenue",
            "yoy",
            "mom",
            "cum_yoy",
            "ttm",
            "ttm_yoy",
            "record",
        )
    )


def _build_sidebar_entries(facts: DataFrame, favorites: DataFrame) -> DataFrame:
    entries = _build_list_entries(facts).join(
        favorites.select("code", lit(0).alias("star")).distinct(), "code", "left"
    )
    return entries.withColumn(
        "group_rank", explode(array_compact(array("star", "group_rank")))
    )


def _group_heading() -> Column:
    return coalesce(group_name_for_rank("group_rank"), lit(FAVORITES_GROUP))


def _build_list_entries(facts: DataFrame) -> DataFrame:
    return _get_latest_metrics(facts).select(
        "code",
        "revenue",
        group_rank("sector").alias("group_rank"),
        display_name("name_ko", "name_zh").alias("display_name"),
        col("date").alias("last_date"),
        "yoy",
        (col("date") == latest_month(facts)).alias("is_new"),
    )


def _join_requests_to_series(
    requests: DataFrame, series: DataFrame, fan_out: int
) -> DataFrame:
    """Join each request with a valid unit to its company's series, adding ``divisor`` and ``shown_from``.

    A start month after the company's ``last_date`` would give an empty chart, so it falls back to the full history.
    """
    request_params = requests.select(
        "request_id", "code", "start_month", unit_divisor("unit").alias("divisor")
    )
    joined = salted_join(
        request_params.dropna(subset="divisor"),
        series,
        ["code"],
        row_id="request_id",
        fan_out=fan_out,
    )
    start_month = col("start_month")
    return joined.withColumn(
        "shown_from", when(start_month <= col("last_date"), start_month).otherwise("")
    )
