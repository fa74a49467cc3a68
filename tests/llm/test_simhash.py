"""Test SimHash fingerprints against a reference implementation and components against an all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from revtide.llm import queries, simhash
from revtide.llm.components import connected_components
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, collect_rows, settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def reference_components(fingerprints, max_distance=3):
    """Label each fingerprint with the lowest list index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency, labels = np.bitwise_count(
        values[:, None] ^ values
    ) <= max_distance, np.arange(len(values))
    while not np.array_equal(
        min_labels := [labels[row].min() for row in adjacency], labels
    ):
        labels = np.array(min_labels)
    return labels


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = reference_components(fingerprints)
    min_doc_ids = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{value:016x}",
            "component_id": min_doc_ids.get(label),
        }
        for (doc_id, _), value, label in zip(rows, fingerprints, labels)
    ]


def test_sample_documents_match_reference(spark, data_dir):
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir),
        expected_groups(read_sample_documents(data_dir)),
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_documents_match_reference(spark, rows):
    assert_same_rows(
        simhash.find_near_duplicates(documents(spark, rows)), expected_groups(rows)
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3, 4])
def test_edges_connect_exactly_the_fingerprints_within_max_distance(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    values = {
        *centers,
        *(
            flip_bits(center, max_distance + extra)
            for center in centers
            for extra in (0, 1)
        ),
    }
    values |= {flip_bits(centers[2], rng.randint(1, 4)) for _ in range(300)}
    signed = np.sort(np.array(list(values), np.uint64).view(np.int64))
    distinct_df = spark.createDataFrame(pa.table({"fingerprint": signed})).repartition(
        3
    )
    roots = connected_components(
        simhash.build_fingerprint_edges(
            distinct_df, max_distance, variants_per_bucket=20_000
        )
    )
    expected = zip(
        signed.tolist(),
        signed[reference_components(signed.view(np.uint64), max_distance)].tolist(),
    )
    assert sorted(roots.collect()) == [
        (node, root) for node, root in expected if node != root
    ]


def test_connected_components_handles_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(500), 500)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (node, 1001) for node in range(1002, 4000)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        roots = connected_components(
            spark.createDataFrame([*edges, (3000, 1000)], "node long, root long")
        )
        assert sorted(roots.collect()) == [(n, 0) for n in range(1, 500)] + [
            (n, 1000) for n in range(1001, 4000)
        ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    rows = [
        (9, long_text + " more"),
        (None, long_text),
        *((n, long_text) for n in range(10, 60)),
    ]
    rows += [
        (70, short_text),
        (70, short_text),
        (70, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (81, None),
        (80, " "),
    ]
    docs = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (9, long_text + " more"),
        (70, short_text),
        (70, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (80, " "),
    ]
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(expected)
