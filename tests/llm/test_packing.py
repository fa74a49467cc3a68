"""Test bin completion against exhaustive search, and packed sequences against tokenizer output."""

import math
import zlib
from collections import Counter
from itertools import batched, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from revtide.llm import packing, queries
from revtide.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from revtide.llm.pretokens import resolve_tokenizer_path
from tests.llm.samples import documents, make_edge_case_documents, read_sample_documents
from tests.support import assert_same_rows, collect_rows


def optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins using dynamic programming over subsets.

    Each subset stores its lowest bin count, with ties broken by the smallest load in the last bin.
    """
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        {
            "doc_id": doc_id,
            "piece": n,
            "start": n * capacity,
            "length": len(ids),
            "ids": np.array(ids, "<u4").tobytes(),
        }
        for (doc_id, _), encoding in zip(rows, encodings)
        for n, ids in enumerate(batched([*encoding.ids, 1], capacity))
    ]


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 40), max_size=10)
    | st.lists(st.integers(8, 19), min_size=6, max_size=11)
)
def test_pack_bins_is_optimal_when_search_completes(sizes):
    bins = pack_bins(sizes, 40, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 40 for bin_items in bins
    )
    assert lower_bound(sizes, 40) <= len(bins) == optimal_bin_count(sizes, 40)


def test_pack_bins_improves_on_best_fit_and_uses_it_as_fallback():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert (
        len(pack_bins(sizes, 100, max_steps=0))
        == len(best_fit_decreasing(sizes, 100))
        == 110
    )
    assert len(pack_bins(sizes, 100, max_steps=1000)) == 90


def test_packs_sample_documents_into_minimum_number_of_sequences(spark, data_dir):
    packed_table = queries.packed_pieces(spark, data_dir).toArrow()
    expected = expected_pieces(read_sample_documents(data_dir), 4096)
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(packed_table.drop_columns(["sequence_id", "offset"]), expected)
    assert count_sequences(packed_table.to_pylist(), 4096) == math.ceil(
        sum(piece["length"] for piece in expected) / 4096
    )


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_documents(), (7, "a " * 63), (8, "a " * 64)], []],
    ids=["odd", "empty"],
)
def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, rows):
    packed_df = packing.pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        64,
        end_id=1,
    )
    expected = expected_pieces(rows, 64)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = collect_rows(packing.assemble_sequences(packed_df))
    assert len(sequences) == count_sequences(collect_rows(packed_df), 64)
    unpacked = Counter(
        (doc_id, ids.tobytes())
        for row in sequences
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(np.array(row["input_ids"], "<u4"), row["offsets"][1:]),
        )
    )
    assert unpacked == Counter((piece["doc_id"], piece["ids"]) for piece in expected)


def test_grouped_packing_is_near_optimal_and_independent_of_row_order(spark):
    columns = (
        "id AS doc_id",
        "0 AS piece",
        "pmod(hash(id), 60) + 1 AS length",
        "'x' AS row_hash",
        "'y' AS offset",
    )
    pieces_df = spark.range(6000).selectExpr(*columns)
    packed_rows = collect_rows(
        packing.place_pieces(pieces_df, 100, pieces_per_group=500)
    )
    assert (
        count_sequences(packed_rows, 100)
        <= 1.01 * sum(row["length"] for row in packed_rows) / 100
    )
    assert_same_rows(
        packing.place_pieces(pieces_df.repartition(5), 100, pieces_per_group=500),
        packed_rows,
    )


@pytest.mark.parametrize(
    "length", ["pmod(hash(id), 99) + 1", "1"], ids=["short", "single_tokens"]
)
def test_merges_underfilled_sequences_across_groups(spark, length):
    pieces_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length} AS length", "'x' AS row"
    )
    packed_table = packing.place_pieces(pieces_df, 4096).toArrow()
    assert_same_rows(packed_table.drop_columns(["sequence_id", "offset"]), pieces_df)
    assert count_sequences(packed_table.to_pylist(), 4096) == math.ceil(
        sum(packed_table["length"].to_pylist()) / 4096
    )


def test_packing_terminates_when_no_sequences_can_be_merged(spark):
    pieces_df = spark.range(200).selectExpr(
        "id AS doc_id", "0 AS piece", "60 AS length"
    )
    packed_rows = collect_rows(
        packing.place_pieces(pieces_df, 100, pieces_per_group=20)
    )
    assert len(packed_rows) == count_sequences(packed_rows, 100) == 200


def test_repacking_never_increases_sequence_count(spark):
    sequences = [[51, 26, 23]] * 6 + [[27, 27, 23, 23]] * 3
    assert len(best_fit_decreasing(list(chain(*sequences)), 100)) == 11
    placements = [
        (size, n, sum(sizes[:i]))
        for n, sizes in enumerate(sequences)
        for i, size in enumerate(sizes)
    ]
    columns = [
        "row",
        "row_hash",
        "doc_id",
        "piece",
        "length",
        "sequence_id",
        "offset",
        "reopen",
    ]
    packed_df = spark.createDataFrame(
        [(n, n, n, 0, *placement, True) for n, placement in enumerate(placements)],
        columns,
    )
    repacked_rows = collect_rows(
        packing._pack_groups(
            packed_df, col("sequence_id"), 1, 0, capacity=100, search_steps=0
        )
    )
    assert (
        len(repacked_rows) == len(placements)
        and count_sequences(repacked_rows, 100) == 9
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="between 1 and 8 tokens"):
        packing.place_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8
        ).collect()
