"""Company rankings by growth and revenue. Ties are broken by code in ascending lexicographic order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    desc_nulls_last,
    lit,
    rint,
    row_number,
)

from revtide.functions.companies import group_name_for_rank
from revtide.functions.numbers import UNIT_DIVISORS, growth, round_to_bigint
from revtide.functions.text import null_to_empty
from revtide.functions.timeline import (
    latest_month,
    previous_month_value,
    with_period_columns,
    previous_year_value,
)
from revtide.operators.companies import get_latest_rows, with_sector_group
from revtide.operators.metrics import with_metrics
from revtide.operators.skew import with_rank


def order_by_growth_desc() -> list[Column]:
    return [desc_nulls_last("yoy"), asc("code")]


def order_by_revenue_desc() -> list[Column]:
    """Return sort keys for descending revenue, rounded to whole thousands to match the dashboard."""
    return [rint("revenue").desc(), asc("code")]


def get_latest_snapshot(facts: DataFrame) -> DataFrame:
    """Return facts and metrics for the table's latest month. Companies that have not filed it are excluded."""
    return with_metrics(facts).filter(col("date") == latest_month(facts))


def yoy_ranking(facts: DataFrame) -> DataFrame:
    """Build the monthly report: companies ranked by latest-month year-over-year growth, with record highs flagged."""
    report = get_latest_snapshot(facts).select(
        "code",
        "date",
        concat(null_to_empty("name_ko"), lit("("), "code", lit(")")).alias("label"),
        "yoy",
        "mom",
        (col("revenue") / UNIT_DIVISORS["b"]).alias("revenue_billions"),
        "record",
    )
    return with_rank(report, order_by_growth_desc()).select(
        "code", "rank", *report.columns[1:]
    )


def rank_by_size(facts: DataFrame) -> DataFrame:
    """Rank all companies by revenue in their last reported month, regardless of how old it is."""
    ranked = with_rank(get_latest_rows(facts, "revenue"), order_by_revenue_desc())
    return ranked.select(
        "code", "rank", "last_date", round_to_bigint("revenue").alias("revenue")
    )


def build_ranking_history(facts: DataFrame) -> DataFrame:
    """Rank companies by growth for every month, including each company's rank in the previous calendar month."""
    ranked = with_rank(
        with_metrics(facts).select("date", "code", "yoy"),
        order_by_growth_desc(),
        within=["date"],
    )
    return with_period_columns(ranked).select(
        *ranked.columns, previous_month_value("rank").alias("prev_rank")
    )


def find_group_leaders(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` companies by growth per sector group and month, among those with positive prior-year revenue.

    Spark applies the limit within each task before the shuffle, so a large group is never sent to one task in full.
    """
    eligible = (
        with_sector_group(facts)
        .withColumn("base", previous_year_value("revenue"))
        .filter(col("base") > 0)
        .withColumn("yoy", growth("revenue", "base"))
    )
    rank = row_number().over(
        Window.partitionBy("date", "group_rank").orderBy(*order_by_growth_desc())
    )
    leaders = eligible.withColumn("rank", rank).filter(col("rank") <= top_n)
    return leaders.select(
        "date",
        group_name_for_rank("group_rank").alias("sector_group"),
        "rank",
        "code",
        "revenue",
        "yoy",
    )
