"""Benchmark contamination detection for training documents, using suffix arrays.

Each task builds a suffix array over its documents one shard at a time and binary-searches it for every suffix of
the benchmark. Document text is never shuffled. Words are runs of ASCII letters, digits and non-ASCII characters,
with A-Z lowercased, so matching ignores differences in punctuation and whitespace.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revtide.llm.batches import (
    CHUNK_BYTES,
    TextBatch,
    iter_text_chunks,
    split_words,
    to_text_batch,
)
from revtide.llm.frames import (
    KEY_FIELD,
    filter_by_keys,
    to_keyed_texts,
    text_or_empty,
    with_doc_id,
)
from revtide.llm.suffix_array import SENTINEL, SuffixArray

MIN_MATCH_WORDS = 10

# The benchmark is broadcast in blocks of this size, exceeded by at most one item. Each block costs one corpus scan.
BLOCK_BYTES = 8 << 20

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_MATCH_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each document's word-for-word matches with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A match is at least ``min_words`` consecutive words of an item, or all of a shorter item. ``matches`` lists the
    maximal matches, each with its ``start`` and ``length`` in document words and the ``item_id`` and ``item_start``
    of one source item. ``item_ids`` lists all matching items, ``n_hit`` counts the words covered by any match, and
    ``longest_match`` is 0 if there are no matches.

    Documents and items with no words never match. An item with a null id can match but is omitted from ``item_ids``.
    Duplicate input rows produce a single output row.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    merged = (
        _find_matches(
            docs,
            _broadcast_benchmark_blocks(benchmark, block_bytes),
            id_type,
            min_words,
            shard_bytes,
        )
        .groupBy("key")
        .agg(
            F.max("n_words").alias("n_words"),
            array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
            _maximal_matches(
                collect_set(when(size("matches") > 0, col("matches")))
            ).alias("matches"),
        )
    )
    matches = col("matches")
    new_word_counts = transform(
        matches,
        lambda match, i: least(
            match["length"], _match_end(match) - _match_end(get(matches, i - 1))
        ),
    )
    summary_columns = {
        "n_hit": aggregate(
            new_word_counts, lit(0).cast("long"), lambda acc, x: acc + x
        ),
        "longest_match": coalesce(array_max(matches["length"]), lit(0)),
        "contaminated": size(matches) > 0,
    }
    return with_doc_id(merged.withColumns(summary_columns))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_MATCH_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, preserving the schema and duplicate rows.

    Rows that match the first benchmark block are filtered out during the scan, so a single-block benchmark needs one
    corpus scan and no shuffle, however many documents are dropped. Each additional block gets its own scan, and its
    matches are removed with an anti join, so that no worker holds more than one block.
    """
    first_block, *remaining_blocks = _broadcast_benchmark_blocks(benchmark, block_bytes)

    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark_index = _BenchmarkIndex(first_block.value, min_words)
        for texts in batches:
            shards = iter_text_chunks(
                [pa.record_batch({"key": pa.nulls(len(texts)), "text": texts})]
            )
            yield pa.array(
                [
                    not matches
                    for shard in shards
                    for matches in _search_shard(shard, benchmark_index)["matches"]
                ],
                "bool",
            )

    # Mark the UDF nondeterministic so Spark doesn't push the filter below a repartition meant to parallelize it.
    clean_docs = docs.where(
        arrow_udf(is_clean, "boolean").asNondeterministic()(
            text_or_empty().cast("binary")
        )
    )
    if not remaining_blocks:
        return clean_docs
    block_matches = _find_matches(
        docs,
        remaining_blocks,
        benchmark.schema["item_id"].dataType.simpleString(),
        min_words,
        CHUNK_BYTES,
    )
    return filter_by_keys(clean_docs, block_matches.where(size("matches") > 0), "anti")


class _BenchmarkIndex:
    """A block of benchmark items encoded as one sequence of word ids, with a sentinel after each item."""

    def __init__(self, block: list[tuple], min_words: int):
        self.ids = [item_id for item_id, _ in block]
        texts = pa.array([text for _, text in block], pa.binary())
        words, offsets = split_words(
            to_text_batch(pa.record_batch({"key": self.ids, "text": texts})), SEPARATORS
        )
        self.vocabulary = words.unique()
        self.words, self.starts = self.number(words, offsets)
        self.item_at = np.repeat(np.arange(len(block)), np.diff(self.starts))
        self.min_length_at = np.minimum(np.diff(offsets), min_words)[self.item_at]

    def number(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated word ids and text offsets. Out-of-vocabulary words can't match, so become sentinels."""
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        word_ids = word_ids.astype(np.min_scalar_type(len(self.vocabulary) + 1))
        return np.insert(word_ids, offsets[1:], SENTINEL), offsets + np.arange(
            len(offsets)
        )


def _find_matches(
    docs: DataFrame,
    blocks: Iterable[Broadcast],
    id_type: str,
    min_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Search ``docs`` for each benchmark block, returning one row per input row and block."""
    schema = StructType.fromDDL(
        f"{KEY_FIELD}, n_words long, item_ids array<{id_type}>, "
        f"matches array<struct<start: long, length: long, item_id: {id_type}, item_start: long>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def find_block_matches(block: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            benchmark_index = _BenchmarkIndex(block.value, min_words)
            for shard in iter_text_chunks(batches, shard_bytes):
                yield pa.record_batch(
                    _search_shard(shard, benchmark_index), schema=arrow_schema
                )

        return to_keyed_texts(docs).mapInArrow(search_shards, schema)

    return reduce(DataFrame.union, map(find_block_matches, blocks))


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark as one or more lists of ``(item_id, text)`` tuples."""
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    block, buffered_bytes = [], 0
    for item_id, text in benchmark.select(
        "item_id", text_or_empty().cast("binary")
    ).toLocalIterator():
        if buffered_bytes >= block_bytes:
            yield broadcast(block)
            block, buffered_bytes = [], 0
        block.append((item_id, bytes(text)))
        buffered_bytes += len(text) + 1
    yield broadcast(block)


def _search_shard(shard: TextBatch, benchmark_index: _BenchmarkIndex) -> dict:
    word_ids, doc_starts = benchmark_index.number(*split_words(shard, SEPARATORS))
    suffix_array = SuffixArray(word_ids)
    match_lengths = np.zeros(len(word_ids), np.int64)
    source_positions = np.zeros(len(word_ids), np.int64)
    item_ids = [set() for _ in range(len(shard.keys))]

    for length, suffixes, low, high in suffix_array.search(benchmark_index.words):
        is_min_length = benchmark_index.min_length_at[suffixes] == length
        ids_by_range = defaultdict(set)
        for suffix, start, end in zip(
            suffixes[is_min_length], low[is_min_length], high[is_min_length]
        ):
            ids_by_range[start, end].add(
                benchmark_index.ids[benchmark_index.item_at[suffix]]
            )
        for (start, end), ids in ids_by_range.items():
            for doc_idx in np.unique(
                np.searchsorted(doc_starts, suffix_array.order[start:end], "right") - 1
            ):
                item_ids[doc_idx] |= ids

        eligible = np.flatnonzero(benchmark_index.min_length_at[suffixes] <= length)
        eligible = eligible[np.unique(low[eligible], return_index=True)[1]]
        positions = suffix_array.places(low[eligible], high[eligible])
        match_lengths[positions], source_positions[positions] = length, np.repeat(
            suffixes[eligible], high[eligible] - low[eligible]
        )

    matches = [[] for _ in item_ids]
    positions = np.flatnonzero(match_lengths)
    positions = positions[
        np.diff(np.maximum.accumulate(positions + match_lengths[positions]), prepend=0)
        > 0
    ]
    for position, doc_idx in zip(
        positions, np.searchsorted(doc_starts, positions, "right") - 1
    ):
        item_idx = benchmark_index.item_at[source_positions[position]]
        item_start = source_positions[position] - benchmark_index.starts[item_idx]
        matches[doc_idx].append(
            (
                position - doc_starts[doc_idx],
                match_lengths[position],
                benchmark_index.ids[item_idx],
                item_start,
            )
        )
    sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
    return {
        "key": shard.keys,
        "n_words": np.diff(doc_starts) - 1,
        "item_ids": sorted_item_ids,
        "matches": matches,
    }


def _match_end(match: Column) -> Column:
    return match["start"] + match["length"]


def _maximal_matches(matches_by_block: Column) -> Column:
    """Return the maximal matches sorted by start. A match from one block may be contained in a match from another."""

    def append_if_maximal(acc: Column, match: Column) -> Column:
        is_contained = _match_end(match) <= _match_end(try_element_at(acc, lit(-1)))
        return when(is_contained, acc).otherwise(array_append(acc, match))

    matches = flatten(matches_by_block)
    sorted_matches = sort_array(
        transform(matches, lambda m: struct(m["start"], -m["length"], m.alias("match")))
    )
    merged = aggregate(
        sorted_matches["match"], F.slice(matches, 1, 0), append_if_maximal
    )
    return when(size(matches_by_block) > 1, merged).otherwise(matches)
