"""Test that lookup joins match a plain join and distribute skewed keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from revtide.llm import frames
from tests.llm.samples import documents, make_edge_case_documents, get_query_plan
from tests.support import LARGE_TABLE_CONF, assert_same_rows, collect_rows, settings


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(50, True), (49, False)])
def test_join_lookup_broadcasts_small_tables_and_salts_large_ones(
    spark, capsys, max_rows, is_broadcast
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS k"
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "id", key_expr, "'theirs' AS salt"
    )
    lookup_df = spark.range(50).selectExpr("id AS k", "-id AS found")
    joined_df = frames.join_lookup(skewed_df, lookup_df, "k", "id", max_rows)
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == is_broadcast
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(joined_df.withColumn("task", spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 2500


def test_filter_by_keys_skips_broadcast_above_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1)
    docs_df = documents(spark, make_edge_case_documents())
    exclude_condition = "doc_id IS NULL OR text IS NULL"
    filtered_df = frames.filter_by_keys(
        docs_df, frames.to_keyed_texts(docs_df.filter(exclude_condition)), "anti"
    )
    assert "Broadcast" not in get_query_plan(filtered_df, capsys)
    assert_same_rows(filtered_df, docs_df.filter(f"NOT ({exclude_condition})"))
