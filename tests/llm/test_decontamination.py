"""Test suffix array matching against a sliding-window SQL reference and brute-force search."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtide.llm import queries
from revtide.llm.decontamination import decontaminate, find_contamination
from revtide.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from revtide.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    read_sample_table,
    sql,
)
from tests.support import assert_same_rows, collect_rows

SEQUENCE_STRATEGY = st.lists(
    st.sampled_from([SENTINEL, 1, 1, 1, 2, 3]), max_size=30
).map(lambda words: [*words, SENTINEL])


def make_items_table(items):
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY)
def test_search_finds_all_occurrences_of_every_query_substring(words, query):
    index = SuffixArray(np.array(words))
    matches = {
        (start, length, position)
        for length, *ranges in index.search(np.array(query))
        for start, low, high in zip(*ranges)
        for position in index.order[low:high]
    }
    assert matches == {
        (start, length, position)
        for start in range(len(query))
        for length in range(1, query.index(SENTINEL, start) - start + 1)
        for position in range(len(words))
        if words[position : position + length] == query[start : start + length]
    }


def test_sample_overlap_matches_sql_reference(spark, data_dir):
    tables = {
        name: read_sample_table(data_dir, name) for name in ("documents", "benchmark")
    }
    expected = sql(BENCHMARK_OVERLAP_SQL, **tables)
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir).drop("longest_match"), expected
    )
    assert any(expected["contaminated"].to_pylist())


@pytest.mark.parametrize(
    ("has_documents", "has_items"), [(True, True), (True, False), (False, True)]
)
def test_edge_case_overlap_matches_sql_reference(
    spark, tmp_path, has_documents, has_items
):
    ten_words = "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10"
    texts = [
        *EDGE_CASE_TEXTS,
        ten_words.upper().replace(" ", "-\n"),
        ten_words[:-4],
        "q10 " + ten_words[3:],
        f"{ten_words} and {ten_words} q11",
        "É",
    ]
    items = [
        (2, ten_words + " q11"),
        (10, "x " + ten_words),
        (3, "two WORDS"),
        (3, "two words"),
        (4, None),
        (5, "?!"),
        (6, "é"),
    ]
    items += [(7, "a " * 40), (8, generate_text(0, 3000))]
    texts = texts * has_documents
    items = items * has_items
    tables = {
        "documents": make_documents_table(enumerate(texts)),
        "benchmark": make_items_table(items),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    overlap_df = queries.benchmark_overlap(spark, str(tmp_path)).drop("longest_match")
    assert_same_rows(overlap_df, sql(BENCHMARK_OVERLAP_SQL, **tables))


@pytest.mark.parametrize(
    "limits", [{}, {"shard_bytes": 100, "block_bytes": 40}], ids=["whole", "in_blocks"]
)
def test_reports_maximal_matches_with_their_positions(spark, limits):
    rng = random.Random(4)
    texts = [rng.choices("abc", k=rng.randint(0, 30)) for _ in range(60)]
    items = [rng.choices("abc", k=rng.randint(3, 12)) for _ in range(8)]
    benchmark_df = spark.createDataFrame(
        make_items_table(enumerate(map(" ".join, items)))
    )
    report_rows = collect_rows(
        find_contamination(
            documents(spark, enumerate(map(" ".join, texts))), benchmark_df, 5, **limits
        )
    )
    assert len(report_rows) == len(texts)
    for row in report_rows:
        words = texts[row["doc_id"]]
        all_matches = [
            (start, start + length, item_id)
            for item_id, item in enumerate(items)
            for start in range(len(words))
            for item_start in range(len(item))
            if (length := len(commonprefix([words[start:], item[item_start:]])))
            >= min(5, len(item))
        ]
        spans = {match[:2] for match in all_matches}
        maximal_spans = [
            span
            for span in spans
            if sum(other[0] <= span[0] and span[1] <= other[1] for other in spans) == 1
        ]
        assert [
            (match["start"], match["start"] + match["length"])
            for match in row["matches"]
        ] == sorted(maximal_spans)
        assert row["item_ids"] == sorted({match[2] for match in all_matches})
        assert row["n_hit"] == len(
            {position for span in spans for position in range(*span)}
        )
        assert row["longest_match"] == max(
            (end - start for start, end in spans), default=0
        )
        for start, length, item_id, item_start in (
            match.values() for match in row["matches"]
        ):
            assert (
                words[start : start + length]
                == items[item_id][item_start : item_start + length]
            )


def test_removes_only_contaminated_rows_regardless_of_id(spark):
    docs_df = documents(spark, make_edge_case_documents())
    benchmark_df = spark.createDataFrame(
        make_items_table([(None, generate_text(2, 12)), (None, generate_text(3, 12))])
    )
    contaminated_texts = (generate_text(2, 60), generate_text(3, 60))
    assert_same_rows(
        decontaminate(docs_df, benchmark_df),
        [row for row in collect_rows(docs_df) if row["text"] not in contaminated_texts],
    )
    report_df = find_contamination(docs_df, benchmark_df)
    assert report_df.count() == docs_df.distinct().count()
    assert (
        report_df.filter("contaminated").select("n_hit", "item_ids").collect()
        == [(12, [])] * 2
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1], ids=["one_block", "a_block_per_item"]
)
def test_decontaminate_matches_contamination_report(spark, block_bytes):
    docs_df = documents(
        spark, [*((n, generate_text(n, 40)) for n in range(20)), (20, None), (21, "")]
    )
    benchmark_df = spark.createDataFrame(
        make_items_table([(n, generate_text(n, 12)) for n in (3, 5, 8, 99)])
    )
    clean_report_df = find_contamination(docs_df, benchmark_df).filter(
        "NOT contaminated"
    )
    decontaminated_df = decontaminate(docs_df, benchmark_df, block_bytes=block_bytes)
    assert decontaminated_df.count() == 19
    assert_same_rows(decontaminated_df, docs_df.join(clean_report_df, "doc_id", "semi"))


def test_decontaminate_scans_corpus_once_without_shuffle(spark, small_data_dir, capsys):
    docs_df, benchmark_df = (
        queries.read_text_table(spark, small_data_dir, name)
        for name in ("documents", "benchmark")
    )
    plan = get_query_plan(decontaminate(docs_df, benchmark_df), capsys)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
