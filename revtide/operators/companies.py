"""Company-level queries on the store. Attributes may change over time, so each company's latest row is used."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from revtide.functions.companies import display_name, group_name_for_rank, group_rank
from revtide.functions.months import month_to_period
from revtide.functions.timeline import latest_month, last_row_value, with_period_columns


def get_latest_rows(facts: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per ``code``, with its ``last_date`` and the given columns.

    Spark keeps only the latest row per company within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("code").orderBy(desc("date")))
    latest = facts.withColumn("recency", row_number).filter(col("recency") == 1)
    return latest.select("code", col("date").alias("last_date"), *columns)


def with_sector_group(facts: DataFrame) -> DataFrame:
    """Add the period columns and set ``group_rank`` on every row from the company's latest sector."""
    return with_period_columns(facts).withColumn(
        "group_rank", last_row_value(group_rank("sector"))
    )


def count_companies_by_group(facts: DataFrame) -> DataFrame:
    """Count the companies in each non-empty sector group."""
    return (
        get_latest_rows(facts, "sector")
        .groupBy(group_rank("sector").alias("group_rank"))
        .agg(count("*").alias("n_companies"))
        .select(
            group_name_for_rank("group_rank").alias("sector_group"),
            "group_rank",
            "n_companies",
        )
    )


def find_stale_companies(facts: DataFrame) -> DataFrame:
    """Find companies missing the table's latest month, with the number of months they are behind."""
    months_behind = month_to_period(latest_month(facts)) - month_to_period("last_date")
    companies = get_latest_rows(facts, "name_ko", "name_zh").select(
        "code",
        display_name("name_ko", "name_zh").alias("display_name"),
        "last_date",
        months_behind.alias("months_behind"),
    )
    return companies.filter(col("months_behind") > 0)


def get_stored_highs(facts: DataFrame) -> DataFrame:
    """Return each company's ``last_period`` and its maximum revenue as ``stored_high``."""
    last_period = F.max(month_to_period("date")).alias("last_period")
    return facts.groupBy("code").agg(last_period, F.max("revenue").alias("stored_high"))


def summarize_store(facts: DataFrame) -> DataFrame:
    """Return a single row with the store's row count, company count, and first and last month."""
    return facts.agg(
        count("*").alias("n_rows"),
        count_distinct("code").alias("n_companies"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )
