"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from revtide.schemas import INPUT_SCHEMAS
from revtide.sources.versions import VersionedFolder

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    fields = (field.split() for field in INPUT_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row_count
        for _, row_count in df.select(spark_partition_id()).groupBy(1).count().collect()
    ]


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def add_months(month: str, count: int) -> str:
    year, month_index = divmod(int(month[:4]) * 12 + int(month[5:]) - 1 + count, 12)
    return f"{year:04d}-{month_index + 1:02d}"


def make_revenue_series(
    code: str, start: str, revenues: Iterable[float | None], **attributes
) -> list[dict]:
    """Build a company's revenue rows for consecutive months from ``start``; a None revenue skips that month."""
    return [
        {
            "code": code,
            "date": add_months(start, offset),
            "revenue": float(revenue),
            **attributes,
        }
        for offset, revenue in enumerate(revenues)
        if revenue is not None
    ]


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the ``order_by`` columns."""
    return [
        row[name]
        for row in sorted(
            collect_rows(df), key=lambda row: [row[key] for key in order_by]
        )
    ]


def get_revenue_by_key(
    facts: DataFrame | Iterable[dict],
) -> dict[tuple[str, str], float]:
    """Return revenue keyed by code and month, asserting that the keys are unique."""
    rows = collect_rows(facts)
    revenue_by_key = {(row["code"], row["date"]): row["revenue"] for row in rows}
    assert len(revenue_by_key) == len(rows)
    return revenue_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""

    def sort_key(row: dict) -> list:
        items_doubles_last = sorted(
            row.items(), key=lambda item: (item[0] in double_columns, item[0])
        )
        return [(value is not None, value) for _, value in items_doubles_last]

    actual, expected = collect_rows(actual), collect_rows(expected)
    double_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, abs_tol=1e-9)
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def running_ahead(spark: SparkSession, data_dir: str, queries: Iterable[Callable]):
    """Prefetch query results for later tests in a thread pool and yield a function that returns a query's result."""

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield lambda query: (
            run_query(query) if futures[query].cancel() else futures[query].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def fail_before_publishing(folder_name: str, version: int):
    """Return a patch that fails a job after it writes the given folder version but before it publishes it."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder: VersionedFolder, metadata: dict) -> None:
        if (Path(folder.path).name, folder.version + 1) == (folder_name, version):
            raise SimulatedJobFailure
        original_publish(folder, metadata)

    return patch.object(VersionedFolder, "publish", publish_or_fail)


# Reproduce large-table query plans by disabling automatic broadcast joins and shuffle partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
