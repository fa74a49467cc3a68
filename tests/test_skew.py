"""Test that skew handling splits hot keys across tasks without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from revtide.operators import skew
from revtide.operators.revisions import get_revenue_as_of, build_revision_history
from revtide.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    keep_greatest,
    salted_join,
    with_rank,
    with_slices,
)
from revtide.plans.feed import update_triage
from revtide.plans.feed_sql import (
    REVENUE_AS_KNOWN_SQL,
    REVISION_HISTORY_SQL,
    UPDATE_TRIAGE_SQL,
)
from revtide.sources.inputs import read_table
from tests.landed import with_sequential_ids, update
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)

N_ROWS = 9000


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many tied values, where a third of the rows share one key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE CAST(id % 700 AS STRING) END AS key"
    return spark.range(N_ROWS).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 5), 0) AS value"
    )


def get_max_partition_size(df):
    return max(
        Counter(
            row["task"]
            for row in collect_rows(df.withColumn("task", spark_partition_id()))
        ).values()
    )


def test_finds_hot_keys_including_null(skewed):
    assert find_hot_keys(skewed, ["key"], rows_per_task=1000).count() == 2
    assert find_hot_keys(skewed, ["key"], rows_per_task=N_ROWS) is None


@pytest.mark.parametrize("max_broadcast_rows", [2000, 100])
def test_salted_join_splits_every_hot_key(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    df = spark.range(48_000).selectExpr("id", "id % 1200 AS key")
    lookup_df = spark.range(1200).toDF("key")
    joined_df = salted_join(df, lookup_df, ["key"], "id", rows_per_task=4).withColumn(
        "task", spark_partition_id()
    )
    key_stats_df = joined_df.groupBy("key").agg(
        count("*").alias("n_rows"), count_distinct("task").alias("n_tasks")
    )
    assert key_stats_df.filter("n_rows = 40 AND n_tasks > 1").count() == 1200


def test_slice_count_depends_on_key_size_not_partition_count(skewed):
    slice_sizes_df = (
        with_slices(skewed, ["key"], ["id"], rows_per_task=100)
        .filter("slice > 0")
        .groupBy("key", "slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 150


def test_triage_with_watchlist_too_large_to_broadcast(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    triage_df = update_triage(spark, odd_dir)
    triage_df.explain()
    assert "BroadcastHashJoin [code" not in capsys.readouterr().out
    assert_same_rows(triage_df, run_sql(odd_dir, UPDATE_TRIAGE_SQL))


@pytest.mark.parametrize(("how", "fan_out"), [("inner", 1), ("left", 1), ("inner", 2)])
def test_salted_join_matches_plain_join_with_balanced_partitions(
    spark, skewed, how, fan_out
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("5", 3), (None, 4)], "key string, found int"
    )
    salted_df = salted_join(
        skewed, lookup_df, ["key"], "id", how, fan_out, rows_per_task=100
    )
    plain_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(salted_df, plain_df)
    assert get_max_partition_size(salted_df) < get_max_partition_size(plain_df) / 2


@pytest.mark.parametrize("within", [[], ["key"]])
def test_rank_matches_row_number_with_balanced_partitions(skewed, within):
    order_by = [desc_nulls_last("value"), "id"]
    window = Window.partitionBy(*within)
    expected_df = skewed.withColumns(
        {
            "rank": row_number().over(window.orderBy(*order_by)),
            "n": count("*").over(window),
        }
    )
    ranked_df = with_rank(skewed, order_by, within, size="n")
    assert_same_rows(ranked_df, expected_df)
    assert get_max_partition_size(ranked_df) < N_ROWS / 5


def test_slices_are_contiguous_and_small(skewed):
    sliced_rows = collect_rows(with_slices(skewed, ["key"], ["id"], rows_per_task=100))
    hot_slices = [
        row["slice"]
        for row in sorted(sliced_rows, key=lambda row: row["id"])
        if row["key"] == "hot"
    ]
    assert len(sliced_rows) == N_ROWS
    assert (
        hot_slices == sorted(hot_slices)
        and max(Counter(hot_slices).values()) < len(hot_slices) / 2
    )
    assert {row["slice"] for row in sliced_rows if row["key"] not in ("hot", None)} == {
        0
    }


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_tables_within_row_limit(
    spark, skewed, capsys, max_rows, is_broadcast
):
    joined_df = skewed.join(broadcast_if_small(spark.range(10), max_rows), "id")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 10


def test_keep_greatest_preserves_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("b", None, "only")],
        "key string, n int, s string",
    )
    assert sorted(keep_greatest(df, ["key"], "n").collect()) == [
        ("a", 2, None),
        ("b", None, "only"),
    ]


@pytest.fixture(
    scope="module", params=[0.0, 0.01, 0.5], ids=["constant", "steady", "flickering"]
)
def hot_feed_dir(request, tmp_path_factory):
    """Write a feed skewed toward one company-month, with many tied fetch times and hundreds of duplicates of one update."""
    rng, revenue, updates = random.Random(3), 1.0, []
    timestamps = ["2026-02-10T08:00"] * 20 + [
        f"2026-02-{day:02d}" for day in range(1, 21)
    ]
    keys = (
        [("1001", "2026-01")] * 240
        + [("1001", "2025-12")] * 30
        + [(f"20{i:02d}", "2026-01") for i in range(30)]
    )
    for update_id, fetched_at in enumerate(sorted(rng.choices(timestamps, k=900))):
        revenue = 3 - revenue if rng.random() < request.param else revenue
        updates.append(update(update_id, fetched_at, *rng.choice(keys), revenue))
    view_requests = (
        {"requested_at": row["fetched_at"], "code": rng.choice([row["code"], None])}
        for row in updates[::3]
    )
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        revenue_updates=updates + updates[450:451] * 400,
        view_requests=with_sequential_ids("request_id", view_requests),
    )


def test_revision_history_is_correct_across_slice_boundaries(spark, hot_feed_dir):
    revisions_df = build_revision_history(
        read_table(spark, hot_feed_dir, "revenue_updates"), rows_per_task=20
    )
    assert_same_rows(revisions_df, run_sql(hot_feed_dir, REVISION_HISTORY_SQL))


def test_as_of_revenue_is_correct_across_slice_boundaries(spark, hot_feed_dir):
    requests_df, updates_df = (
        read_table(spark, hot_feed_dir, name)
        for name in ("view_requests", "revenue_updates")
    )
    assert_same_rows(
        get_revenue_as_of(requests_df, updates_df, rows_per_task=20),
        run_sql(hot_feed_dir, REVENUE_AS_KNOWN_SQL),
    )
