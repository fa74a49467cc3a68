"""Test that each pipeline stage removes only the synthetic rows it is meant to filter out."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents_table,
    make_edge_case_documents,
    generate_text,
)

PASSAGE = generate_text(500, 14)


def run(spark, folder, rows):
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [PASSAGE]}), folder / "benchmark.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    return [
        pq.read_table(folder / "out" / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ], packed_df.toArrow()


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean = {n: generate_text(n, 5000 if n == 2 else 150) for n in range(60)}
    low_quality = {
        100: None,
        101: "too short",
        102: generate_text(102, 150).replace(" ", "### "),
        103: "buy it now " * 50,
    }
    duplicates = {
        200: clean[1],
        201: clean[2] + " appended",
        202: clean[1].replace(" ", "  "),
    }
    contaminated = {
        300: f"{generate_text(300, 100)} {PASSAGE} {generate_text(301, 50)}"
    }
    stage_tables, packed_table = run(
        spark,
        tmp_path,
        [
            (*row, "en", "web")
            for row in (clean | low_quality | duplicates | contaminated).items()
        ],
    )
    assert [table.schema.names for table in stage_tables] == [
        DOCUMENTS_SCHEMA.names
    ] * 3
    doc_ids_by_stage = [sorted(table["doc_id"].to_pylist()) for table in stage_tables]
    assert doc_ids_by_stage == [
        [*clean, *duplicates, *contaminated],
        [*clean, *contaminated],
        [*clean],
    ]
    assert set(packed_table["doc_id"].to_pylist()) == clean.keys()


@pytest.mark.parametrize(
    ("rows", "n_kept"), [(make_edge_case_documents(), 6), ([], 0)], ids=["odd", "empty"]
)
def test_handles_edge_case_and_empty_input(spark, tmp_path, rows, n_kept):
    stage_tables, packed_table = run(spark, tmp_path, rows)
    assert (
        stage_tables[-1].num_rows
        == packed_table["piece"].to_pylist().count(0)
        == n_kept
    )
