"""Check that collector partitions are sized by the number of revenue records in the responses, using synthetic data."""

import pytest
from pyspark.sql.functions import spark_partition_id

from revtide.operators import batches
from revtide.plans import collection
from revtide.sources.tables import RevenueStore
from tests.landed import (
    answer,
    make_api_record,
    with_sequential_ids,
    run,
    make_watchlist,
)
from tests.support import (
    LARGE_TABLE_CONF,
    get_revenue_by_key,
    settings,
    count_rows_per_task,
    write_tables,
)

ROWS_PER_TASK = 100
CODES = [str(code) for code in range(1001, 2501)]


@pytest.mark.parametrize("n_repeats", [0, 2000])
@pytest.mark.parametrize(
    ("query", "winning_run"),
    [
        (collection.collect_corrections, 2),
        (collection.collect_first_load, 1),
        (collection.collect_late_filers, 1),
    ],
)
def test_large_responses_are_sorted_in_bounded_partitions(
    spark, tmp_path, monkeypatch, query, winning_run, n_repeats
):
    polled_codes = CODES + CODES[:1] * n_repeats
    responses = (
        answer(
            run_id, *(make_api_record(code, "2026-01", run_id) for code in polled_codes)
        )
        for run_id in (1, 2)
    )
    data_dir = write_tables(
        tmp_path,
        collector_runs=[
            run(1, "2026-02-10", "2026-01"),
            run(2, "2026-02-11", "2026-01"),
        ],
        raw_api=with_sequential_ids("response_id", responses),
        watchlist=make_watchlist(*CODES),
    )
    original_keep_least = batches.keep_least
    partition_sizes = []

    def spy_keep_least(df, *args):
        partition_sizes.extend(
            size
            for _, size in df.select(spark_partition_id()).groupBy(1).count().collect()
        )
        return original_keep_least(df, *args)

    monkeypatch.setattr(batches, "CANDIDATES_PER_TASK", ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(batches, "keep_least", spy_keep_least)
    assert get_revenue_by_key(query(spark, data_dir)) == {
        (code, "2026-01"): winning_run for code in CODES
    }
    assert (
        sum(partition_sizes) == 2 * len(polled_codes)
        and max(partition_sizes) <= 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "query", [collection.collect_first_load, collection.collect_late_filers]
)
def test_partitions_stay_bounded_with_one_skewed_company(
    spark, tmp_path, monkeypatch, query
):
    records = [make_api_record(code, "2026-01", 1) for code in CODES] + [
        make_api_record(CODES[0], "2026-01", n) for n in range(500)
    ]
    data_dir = write_tables(
        tmp_path,
        collector_runs=[
            run(1, "2026-02-10", "2026-01"),
            run(2, "2026-02-11", "2026-01"),
        ],
        raw_api=with_sequential_ids(
            "response_id", [answer(1, *records), answer(2, *reversed(records))]
        ),
        watchlist=make_watchlist(*CODES),
    )
    original_materialize = batches.materialize
    partition_sizes = []

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        partition_sizes.extend(
            size
            for _, size in materialized_df.select(spark_partition_id())
            .groupBy(1)
            .count()
            .collect()
        )
        return materialized_df

    monkeypatch.setattr(batches, "CANDIDATES_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(batches, "materialize", spy_materialize)
    with settings(spark, LARGE_TABLE_CONF):
        actual = get_revenue_by_key(query(spark, data_dir))
    assert actual == {(code, "2026-01"): 1 for code in CODES} | {
        (CODES[0], "2026-01"): 499
    }
    assert (
        sum(partition_sizes) == 2 * len(CODES)
        and max(partition_sizes) <= 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("query", "change", "winning_run"),
    [
        (collection.collect_late_filers, "insert_unseen", 1),
        (collection.collect_corrections, "upsert", 2),
    ],
)
def test_deduplicates_across_runs_in_bounded_partitions(
    spark, tmp_path, monkeypatch, query, change, winning_run
):
    responses = (
        answer(run_id, *(make_api_record(code, "2026-01", run_id) for code in CODES))
        for run_id in (1, 2)
    )
    data_dir = write_tables(
        tmp_path,
        collector_runs=[
            run(1, "2026-02-10", "2026-01"),
            run(2, "2026-02-11", "2026-01"),
        ],
        raw_api=with_sequential_ids("response_id", responses),
        watchlist=make_watchlist(*CODES),
    )
    original_merge = getattr(RevenueStore, change)
    partition_sizes = []

    def spy_merge(store, df, **progress):
        partition_sizes.extend(count_rows_per_task(df))
        return original_merge(store, df, **progress)

    monkeypatch.setattr(batches, "CANDIDATES_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(RevenueStore, change, spy_merge)
    assert get_revenue_by_key(query(spark, data_dir)) == {
        (code, "2026-01"): winning_run for code in CODES
    }
    assert sum(partition_sizes) == len(CODES) and max(partition_sizes) <= ROWS_PER_TASK
