"""Test that stored table operations size their tasks by row count, using synthetic data."""

import pyarrow.parquet as pq
import pytest

from revtide.sources import tables
from revtide.sources.tables import RevenueStore
from tests.support import (
    LARGE_TABLE_CONF,
    get_revenue_by_key,
    settings,
    table,
    count_rows_per_task,
)

ROWS_PER_TASK = 100
STORED = range(1000, 3000)
INCOMING = range(2500, 4500)


def make_january_history(spark, codes, revenue):
    rows = (
        {"code": str(code), "date": "2026-01", "revenue": revenue}
        for code in reversed(codes)
    )
    return table(spark, "revenue_history", rows)


def expected(codes, revenue):
    return {(str(code), "2026-01"): revenue for code in codes}


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_SORT", ROWS_PER_TASK, raising=False)
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        yield RevenueStore(
            spark, str(tmp_path), initial=make_january_history(spark, STORED, 1)
        )


def test_large_partition_is_written_as_sorted_files_of_bounded_size(
    spark, tmp_path, store
):
    store.append(make_january_history(spark, [3000], 2))
    codes_per_file = sorted(
        pq.ParquetFile(file).read()["code"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    )
    assert [code for codes in codes_per_file for code in codes] == [
        str(code) for code in (*STORED, 3000)
    ]
    assert max(map(len, codes_per_file)) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize(
    ("change", "unmatched", "result"),
    [
        ("insert_unseen", "revenue = 2", expected(INCOMING, 2) | expected(STORED, 1)),
        ("upsert", "revenue = 1", expected(STORED, 1) | expected(INCOMING, 2)),
    ],
)
def test_key_matching_runs_in_tasks_of_bounded_size(
    spark, monkeypatch, store, change, unmatched, result
):
    original_replace, task_sizes = store.replace, []

    def count_and_replace(df, parts):
        task_sizes.extend(count_rows_per_task(df.filter(unmatched)))
        original_replace(df, parts)

    monkeypatch.setattr(store, "replace", count_and_replace)
    getattr(store, change)(make_january_history(spark, INCOMING, 2))
    assert get_revenue_by_key(store.facts()) == result and store.read().count() == len(
        result
    )
    assert sum(task_sizes) == 1500 and max(task_sizes) <= ROWS_PER_TASK
