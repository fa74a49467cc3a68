"""Test shard assignment against a dynamic programming reference over all contiguous partitions."""

import random
import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from revtide.llm import queries
from revtide.llm.sharding import GroupOffsetIndex, assign_shards, write_shards
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, collect_rows
from tests.support import settings as spark_settings


def smallest_capacity(sizes, n_shards):
    best = prefix_sums = np.cumsum([0, *sizes])
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(
                    best[: end + 1], prefix_sums[end] - prefix_sums[: end + 1]
                ).min()
                for end in range(len(prefix_sums))
            ]
        )
    return best[-1]


def make_outline(sizes, groups_per_lookup):
    boundaries = [0, *accumulate(sizes)]

    def lookup_groups(offsets):
        return {
            (boundaries[n - 1], boundaries[n], n - 1, n)
            for n in (bisect_right(boundaries, offset) for offset in offsets)
        }

    return GroupOffsetIndex(boundaries[-1], lookup_groups, groups_per_lookup)


def check_shards(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    sizes_by_shard = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(sizes_by_shard[row["shard"]])
        assert row["size"] == len((row["text"] or "").encode()) + 8
        sizes_by_shard[row["shard"]].append(row["size"])
    groups = [
        list(group)
        for _, group in groupby(rows, lambda row: (row["shard"], row["text"] or ""))
    ]
    assert len(groups) == len({row["text"] or "" for row in rows})
    assert list(sizes_by_shard) == list(range(min(n_shards, len(groups))))
    group_sizes = [sum(row["size"] for row in group) for group in groups]
    assert max(map(sum, sizes_by_shard.values()), default=0) == smallest_capacity(
        group_sizes, n_shards
    )
    return [sum(row_sizes) for row_sizes in sizes_by_shard.values()]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 12) | st.integers(1, 3000), max_size=80),
    st.integers(1, 9),
    st.integers(1, 30),
)
def test_split_points_are_optimal_at_any_index_granularity(
    sizes, n_shards, groups_per_lookup
):
    split_points = make_outline(sizes, groups_per_lookup).cuts(n_shards)
    shard_sizes = np.diff([*split_points, sum(sizes)])
    assert set(split_points) <= {0, *accumulate(sizes)} and shard_sizes.min() >= 0
    assert shard_sizes.max() == smallest_capacity(sizes, n_shards)
    assert np.count_nonzero(shard_sizes) == min(n_shards, len(sizes))


def test_split_point_search_fetches_small_fraction_of_groups():
    rng = random.Random(1)
    index = make_outline(
        [int(rng.lognormvariate(7, 1)) + 8 for _ in range(500_000)], 1024
    )
    index.cuts(24)
    assert len(index.edges) < 20_000


def test_sample_documents_are_balanced_across_shards(spark, data_dir):
    texts = dict(read_sample_documents(data_dir))
    rows = [
        row | {"text": texts.pop(row["doc_id"])}
        for row in collect_rows(queries.shard_assignment(spark, data_dir))
    ]
    assert not texts and all(
        row["text_crc32"] == zlib.crc32(row["text"].encode()) for row in rows
    )
    shard_sizes = check_shards(rows, 24)
    assert min(shard_sizes) > 0.7 * max(shard_sizes)


@pytest.mark.parametrize(
    ("rows", "n_shards"),
    [
        (make_edge_case_documents(), 4),
        (make_edge_case_documents(), 40),
        ([(1, "a")], 1),
        ([], 3),
    ],
)
def test_preserves_columns_of_edge_case_rows(spark, rows, n_shards):
    docs_df = documents(spark, rows)
    sharded_table = assign_shards(
        docs_df.withColumn("shard", lit("replaced")), n_shards, groups_per_look=4
    ).toArrow()
    check_shards(sharded_table.to_pylist(), n_shards)
    assert_same_rows(sharded_table.select(docs_df.columns), docs_df)


def test_slot_assignment_spreads_large_duplicate_group_across_partitions(spark):
    docs_df = documents(
        spark, [(n, "a copy" if n % 2 else f"text {n}") for n in range(3000)]
    )
    with spark_settings(spark, LARGE_TABLE_CONF):
        sharded_rows = collect_rows(
            assign_shards(docs_df, 5, groups_per_look=16).withColumn(
                "task", spark_partition_id()
            )
        )
    check_shards(sharded_rows, 5)
    assert np.bincount([row["task"] for row in sharded_rows]).max() < 900


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [(n, generate_text(n, 20)) for n in range(90)]),
        str(tmp_path / "out"),
        3,
    )
    shard_dirs = sorted((tmp_path / "out").glob("shard=*"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        for shard_dir in shard_dirs
    ]
    assert len(slots_by_shard) == 3 and sum(map(len, slots_by_shard)) == 90
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
