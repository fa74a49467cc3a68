"""Test scores against a dictionary-based reference model, and the Bloom filter against exact counts."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revtide.llm import language_model, queries, varints
from revtide.llm.bloom import LogFrequencyFilter
from revtide.llm.language_model import score_documents, train_language_model
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import assert_same_rows, column, collect_rows

HIGH_PRECISION_FILTER = LogFrequencyFilter(bits_per_entry=64, hashes=20)


def ngrams(text, order):
    """Return the n-grams ending at each token, shortest first."""
    tokens = ["start"] * order + (text or "").encode().lower().split() + ["end"]
    return [
        [tuple(tokens[end - n : end + 1]) for n in range(order)]
        for end in range(order, len(tokens))
    ]


def expected_scores(training_rows, rows, order=2):
    counts = Counter(
        gram
        for _, text in training_rows
        for grams in ngrams(text, order)
        for gram in grams
    )
    unigram_counts = [count for gram, count in counts.items() if len(gram) == 1]
    n_tokens = sum(unigram_counts)
    smoothed_total = sum(unigram_counts) + len(unigram_counts) + 1

    def get_quantised_count(gram):
        return counts[gram] and min(
            (3 * 2 ** (counts[gram].bit_length() - 1) - 1) / 2, n_tokens
        )

    for doc_id, text in rows:
        score = 0.0
        context_counts = [len(training_rows)] * order
        for grams in ngrams(text, order):
            estimates = [get_quantised_count(grams[0])]
            probability = (estimates[0] + 1) / smoothed_total
            for gram, context_count in zip(grams[1:], context_counts):
                estimates.append(
                    min(get_quantised_count(gram), estimates[-1], context_count)
                )
                probability = (
                    0.4 * estimates[-1] / context_count + 0.6 * probability
                    if context_count
                    else probability
                )
            score = score + math.log10(probability)
            context_counts = estimates
        exact_counts = [counts[gram] for (gram,) in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in exact_counts
        )
        token_stats = {
            "n_tokens": len(exact_counts),
            "n_known": sum(map(bool, exact_counts)),
        }
        yield {
            "doc_id": doc_id,
            **token_stats,
            "base_score": base_score,
            "score": score,
        }


@pytest.mark.parametrize("base", [1.2, 2.0, 10.0])
def test_bloom_filter_never_underestimates_and_rarely_overestimates(base):
    rng = np.random.default_rng(1)
    bloom = LogFrequencyFilter(base)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = np.append(rng.zipf(1.5, len(keys) - 1), 2**62)
    bits = np.frombuffer(bloom.build(keys, counts), np.uint8)
    extents = np.full(len(keys), 0), np.full(len(keys), len(bits))
    level_errors = bloom.probe(bits, keys, *extents) - bloom.levels_of(counts)
    assert (
        level_errors.min() == 0
        and np.mean(level_errors > 0) < 0.01
        and np.mean(bloom.probe(bits, absent_keys, *extents) > 0) < 0.01
    )
    assert np.abs(
        np.log(bloom.counts_of(bloom.levels_of(counts)) / counts)
    ).max() < np.log(base)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**64 - 1) | st.sampled_from([127, 128, 2**63, 2**64 - 1])
        ).map(sorted)
    )
)
def test_varints_round_trip_when_runs_are_reordered(runs):
    values = np.array(sum(runs, []), np.uint64)
    offsets = np.cumsum([0, *map(len, runs)])
    for encode, decode in (varints.encode, varints.decode), (
        varints.encode_sorted,
        varints.decode_sorted,
    ):
        decoded, decoded_offsets = decode(encode(values, offsets)[::-1])
        assert [
            decoded[start:end].tolist() for start, end in pairwise(decoded_offsets)
        ] == runs[::-1]


def test_sample_scores_match_reference_model(spark, small_data_dir):
    rows = read_sample_documents(small_data_dir)
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    scored_rows = sorted(
        collect_rows(queries.language_model_scores(spark, small_data_dir)),
        key=lambda row: row["doc_id"],
    )
    assert [row["doc_id"] for row in scored_rows if not row["held_out"]] == [
        doc_id for doc_id, _ in training_rows
    ]
    assert {row["train_tokens"] for row in scored_rows} == {
        sum(row["n_tokens"] for row in scored_rows if not row["held_out"])
    }
    for row, expected in zip(
        scored_rows, expected_scores(training_rows, rows), strict=True
    ):
        assert row["score"] == pytest.approx(expected.pop("score"), rel=0.01, abs=5)
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 3])
@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 30, 0], ids=["broadcast", "at_shards"]
)
def test_edge_case_scores_match_reference_model(
    spark, monkeypatch, order, max_broadcast_bytes
):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 5_000)
    training_rows = make_edge_case_documents()
    rows = [
        *make_edge_case_documents(),
        (200, "never seen before"),
        (201, generate_text(9, 500)),
    ]
    model = train_language_model(
        documents(spark, training_rows),
        order,
        bloom=HIGH_PRECISION_FILTER,
        text_bytes_per_shard=40_000,
    )
    scores_df = score_documents(
        documents(spark, rows), model, max_broadcast_bytes
    ).drop("perplexity")
    assert_same_rows(scores_df, expected_scores(training_rows, rows, order))


def test_broadcast_and_sharded_scoring_match_with_truncated_keys(spark, small_data_dir):
    docs_df = queries.read_text_table(spark, small_data_dir, "documents")
    model = train_language_model(
        docs_df.filter("doc_id % 3 > 0"), text_bytes_per_shard=50_000
    )
    assert model.design.spare_bits > 16 and model.design.n_shards > 1
    assert_same_rows(
        score_documents(docs_df, model, max_broadcast_bytes=0),
        collect_rows(score_documents(docs_df, model)),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 30, -1], ids=["broadcast", "at_shards"]
)
def test_handles_empty_training_or_scoring_input(spark, max_broadcast_bytes):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert score_documents(
        docs_df, train_language_model(empty_df), max_broadcast_bytes
    ).collect() == [(1, 3, 0, 0, 0, 1)]
    assert not score_documents(
        empty_df, train_language_model(docs_df), max_broadcast_bytes
    ).collect()


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unrelated_text(spark):
    rng = random.Random(1)
    phrases = [generate_text(n, 4) for n in range(50)]
    *training_texts, held_out = (
        " ".join(rng.choices(phrases, k=40)) for _ in range(60)
    )
    shuffled = " ".join(rng.sample(held_out.split(), len(held_out.split())))
    model = train_language_model(documents(spark, enumerate(training_texts)))
    scores_df = score_documents(
        documents(spark, enumerate([held_out, shuffled, generate_text(99, 160)])), model
    )
    held_out_perplexity, shuffled_perplexity, unrelated_perplexity = column(
        scores_df, "perplexity", "doc_id"
    )
    assert 5 * held_out_perplexity < shuffled_perplexity < unrelated_perplexity
