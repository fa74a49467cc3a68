"""Readers and writers for the store's CSV export and the dashboard's JSON export. Each write needs a new directory."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, lit

from revtide.functions.numbers import format_amount
from revtide.schemas import FACT_COLUMNS, FACT_KEY, FACT_SCHEMA
from revtide.session import run_concurrently

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Escape quotes by doubling them, as spreadsheets expect, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The dashboard displays Seoul time and a Korean label for the unit (thousands of NTD).
HEADER_TIME_ZONE = "Asia/Seoul"
HEADER_TIME_FORMAT = "%Y-%m-%d %H:%M KST"
HEADER_UNIT = "천 NTD"

HEADER_SCHEMA = (
    "generated_at string, unit string, latest_month string, n_companies bigint"
)
SERIES_SCHEMA = (
    "code string, company_rank int, name_ko string, name_zh string, market string, sector string, "
    "dates array<string>, revenue array<bigint>, yoy array<double>, mom array<double>, ma3 array<bigint>, "
    "ttm array<bigint>, cum_yoy array<double>, record array<boolean>"
)


def write_csv(facts_df: DataFrame, path: str) -> None:
    """Write the facts as CSV, globally sorted by code and date, with a header and byte-order mark (BOM) in each file.

    Without the BOM, spreadsheets misread Chinese and Korean text. Spark has no encoding that writes one, so it is
    prepended to the first column name.
    """
    first_column = FACT_COLUMNS[0]
    (
        facts_df.select(*FACT_COLUMNS)
        .orderBy(*FACT_KEY)
        .withColumn("revenue", format_amount("revenue"))
        .withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
        .write.options(**CSV_OPTIONS, emptyValue="")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the facts from a CSV export. Empty strings and nulls are indistinguishable, so both are read as null."""
    return (
        spark.read.schema(FACT_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST")
        .csv(path)
    )


def write_series(series_df: DataFrame, path: str, generated_at: datetime) -> None:
    """Write ``companies`` (one JSON line each) and a one-line ``header``. A naive datetime is treated as UTC."""
    local_time = generated_at.replace(tzinfo=generated_at.tzinfo or UTC).astimezone(
        ZoneInfo(HEADER_TIME_ZONE)
    )
    header_df = series_df.agg(
        lit(local_time.strftime(HEADER_TIME_FORMAT)).alias("generated_at"),
        lit(HEADER_UNIT).alias("unit"),
        F.max(array_max("dates")).alias("latest_month"),
        count("*").alias("n_companies"),
    )
    run_concurrently(
        series_df.sparkSession,
        lambda: series_df.write.json(f"{path}/companies", ignoreNullFields=False),
        lambda: header_df.write.json(f"{path}/header", ignoreNullFields=False),
    )


def read_series(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the company series and the single-row header from a JSON export."""
    series_df = spark.read.json(
        f"{path}/companies", schema=SERIES_SCHEMA, mode="FAILFAST"
    )
    return series_df, spark.read.json(
        f"{path}/header", schema=HEADER_SCHEMA, mode="FAILFAST"
    )
