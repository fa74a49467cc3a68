"""Readers that load input tables with their declared schemas. Each table is a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revtide.schemas import FACT_SCHEMA, INPUT_SCHEMAS
from revtide.sources.tables import RevenueStore, empty_table
from revtide.sources.versions import VersionedFolder


class MissingStoreError(FileNotFoundError):
    """There is no revenue store to analyze."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_watchlist_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON watchlist file or directory in the ``watchlist_files`` layout, using file paths as ``file_id``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(
        col("_metadata.file_path").alias("file_id"), col("value").alias("body")
    )


def read_store(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Read the revenue facts at ``path``, either plain Parquet or a versioned store managed by this library."""
    folder = VersionedFolder(spark, path)
    if folder.version:
        return RevenueStore(spark, path).facts()
    if folder.holds_plain_files():
        return spark.read.schema(FACT_SCHEMA).parquet(path)
    if missing_ok:
        return empty_table(spark, FACT_SCHEMA)
    raise MissingStoreError(
        f"There is no revenue store at {path}. Collect revenue first."
    )


def read_history(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    return read_store(spark, table_path(data_dir, "revenue_history"), missing_ok)
