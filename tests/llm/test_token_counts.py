"""Test that token counts and IDs match the tokenizer's output for the full text."""

import json
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revtide.llm import queries
from revtide.llm.batches import iter_text_chunks, to_text_batch
from revtide.llm.pretokens import (
    ID_TYPE,
    PretokenCache,
    PretokenEncoder,
    resolve_tokenizer_path,
)
from revtide.llm.token_counts import LengthTable, count_tokens, build_length_table
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_query_plan,
    read_sample_documents,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aZ9 '\n\t\r.,<|>_é字 \u0085 　̸́\x1c\0",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def expected_counts(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": len(encoding),
        }
        for (doc_id, text), encoding in zip(rows, encodings)
    ]


@cache
def forgetful_encoder(name):
    return PretokenEncoder(
        Path(resolve_tokenizer_path(name)).read_text("utf-8"), cache_entries=20
    )


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenization_preserves_token_ids(name, texts):
    encoder = forgetful_encoder(name)
    ids, offsets = encoder.token_ids(
        to_text_batch(pa.record_batch({"key": range(len(texts)), "text": texts}))
    )
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@pytest.mark.parametrize(
    "added", [[], ["éa"]], ids=["as_given", "with_a_token_of_letters"]
)
def test_token_ids_match_tokenizer_for_all_latin_letter_pairs(name, added):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.add_tokens(added)
    letters = list(filter(str.isalpha, map(chr, range(256))))
    text = "".join(f" {a}{b}\n{a}{b}ing" for a, b in product(letters, letters))
    encoder = PretokenEncoder(tokenizer.to_str())
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    for _ in "fresh", "cached":
        assert (
            encoder.token_ids(
                to_text_batch(pa.record_batch({"key": [0], "text": [text]}))
            )[0].tolist()
            == expected
        )


def test_chunks_are_size_bounded_without_splitting_texts():
    batch = pa.record_batch(
        {"key": range(6), "text": [b"ab", b"", b"cd", b"a long one", b"e", b""]}
    )
    assert [
        (chunk.keys.to_pylist(), chunk.data)
        for chunk in iter_text_chunks([batch], max_bytes=4)
    ] == [
        ([0, 1, 2], b"abcd"),
        ([3], b"a long one"),
        ([4, 5], b"e"),
    ]


def test_cache_hits_only_on_exact_pretoken_match():
    ids_by_pretoken = {
        b"a": [1],
        b"a\0": [],
        b"x" * 31: [70_000] * 12,
        b"x" * 32: [2],
        b"many": [3] * 13,
    }
    encoded = [
        np.array(token_ids, ID_TYPE).tobytes() for token_ids in ids_by_pretoken.values()
    ]
    for capacity, n_hits in (1000, 3), (1, 1):
        cache = PretokenCache(capacity, largest_id=70_000)
        cache.put(pa.array(list(ids_by_pretoken)), pa.array(encoded))
        hit_mask, cached_ids = cache.get(pa.array([*ids_by_pretoken, b"x" * 33, b"b"]))
        assert (
            np.flatnonzero(hit_mask).tolist() == list(range(n_hits))
            and cached_ids.to_pylist() == encoded[:n_hits]
        )


def test_length_table_lookup_matches_only_stored_keys():
    keys = [b"a", b"a\0", b"x" * 15, *(b" w%d" % n for n in range(3000))]
    table = LengthTable.of(pa.array(keys), np.arange(len(keys)) % 15)
    assert table.lookup(pa.array(keys)).tolist() == [n % 15 for n in range(len(keys))]
    assert set(
        table.lookup(pa.array([b"a\0\0", b"x" * 16, b"x" * 300, b" w3000", b"\0"]))
    ) == {-1}


def test_length_table_contains_most_frequent_pretokens(spark):
    docs = documents(spark, [(n, f"so often often often rare{n}") for n in range(30)])
    table = build_length_table(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER), entries=2
    )
    assert table.lookup(pa.array([b" often", b"so", b" rare1"])).tolist() == [1, 1, -1]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("entries", [0, 1000])
def test_edge_case_counts_are_independent_of_length_table_size(spark, rows, entries):
    docs = documents(spark, rows)
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    assert_same_rows(
        count_tokens(docs, path, build_length_table(docs, path, entries)),
        expected_counts(rows),
    )


def test_sample_document_counts_match_tokenizer(spark, data_dir):
    expected = [
        row | {"over_limit": row["n_tokens"] > 512}
        for row in expected_counts(read_sample_documents(data_dir))
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_count_tokens_does_not_shuffle(spark, small_data_dir, capsys):
    docs = queries.read_text_table(spark, small_data_dir, "documents")
    assert "Exchange" not in get_query_plan(
        count_tokens(docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)), capsys
    )


def test_rejects_tokenizer_incompatible_with_pretoken_encoding(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(queries.COUNTING_TOKENIZER)).read_bytes()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="by pre-token"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixed.json"))
