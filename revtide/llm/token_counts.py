"""Exact token counts without a shuffle.

A text's token count is the sum over its pre-tokens. Each task looks these up in two tiers: first in a broadcast hash
table of the corpus's frequent pre-tokens, then in the worker's cache, which calls the tokenizer on a miss.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from revtide.llm.batches import iter_text_chunks, fixed_width_keys, flatten
from revtide.llm.frames import KEY_FIELD, to_keyed_texts, with_doc_id
from revtide.llm.pretokens import (
    ID_TYPE,
    PretokenEncoder,
    broadcast_tokenizer,
    get_worker_encoder,
)

# The table has two 17-byte slots per entry, so the broadcast is at most 4.5 MB.
TABLE_ENTRIES = 1 << 17

# A key packs a pre-token's raw bytes and its length into 16 bytes, so distinct pre-tokens never share a key.
MAX_KEY_BYTES = 15

# Upper bound on the table candidates emitted across all tasks, regardless of corpus and cluster size.
MAX_CANDIDATES = 1 << 21


class LengthTable(NamedTuple):
    """An open-addressing hash table from short pre-tokens to their token counts. An all-zero key is an empty slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        size = 2 * len(pretokens) + 1
        table = cls(np.zeros((size, 2), np.uint64), np.zeros(size, np.uint8))
        keys, slots = table._locate(pretokens)
        for key, slot, length in zip(keys, slots.tolist(), lengths):
            while table.keys[slot, 1]:
                slot = (slot + 1) % size
            table.keys[slot], table.lengths[slot] = key, length
        return table

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it isn't in the table."""
        keys, slots = self._locate(pretokens)
        lengths = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots]
            is_hit = (stored_keys == keys[pending]).all(axis=1)
            lengths[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (stored_keys[:, 1] != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.keys)
        return lengths

    def _locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, hashes = fixed_width_keys(pretokens, MAX_KEY_BYTES + 1)
        return keys, hashes % len(self.keys)


def build_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Build a lookup table of the most frequent pre-tokens in ``docs``. It can be reused for other corpora."""
    return _build_length_table(
        docs, broadcast_tokenizer(docs.sparkSession, tokenizer_path), entries
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, matching the tokenizer's count for the full text.

    No special tokens are added, and one that appears literally in a text counts as one token. Null and empty texts
    have zero bytes and tokens, long texts aren't truncated, and duplicate rows are preserved. ``table`` affects only
    performance. If omitted, it is built in an extra pass over ``docs``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    table_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(table or _build_length_table(docs, tokenizer, TABLE_ENTRIES))
    )

    def count_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_table = LengthTable(*table_bc.value)
        encoder = get_worker_encoder(tokenizer)
        for texts in iter_text_chunks(batches):
            pretokens, offsets = encoder.cut(texts)
            dict_encoded = pretokens.dictionary_encode()
            lengths = length_table.lookup(dict_encoded.dictionary)
            is_miss = lengths < 0
            lengths[is_miss] = _encoded_lengths(
                encoder, dict_encoded.dictionary.filter(is_miss)
            )
            totals = np.append(0, np.cumsum(lengths[dict_encoded.indices.to_numpy()]))[
                offsets
            ]
            yield pa.record_batch(
                {
                    "key": texts.keys,
                    "n_bytes": np.diff(texts.offsets),
                    "n_tokens": np.diff(totals),
                }
            )

    return with_doc_id(
        to_keyed_texts(docs).mapInArrow(
            count_batch, f"{KEY_FIELD}, n_bytes long, n_tokens long"
        )
    )


def _build_length_table(
    docs: DataFrame, tokenizer: Broadcast, entries: int
) -> LengthTable:
    """Keep bounded pre-token counts in each task (at most one per core), then merge the tasks' top candidates."""
    n_tasks = docs.sparkSession.sparkContext.defaultParallelism
    candidates_per_task = max(min(entries, MAX_CANDIDATES // n_tasks), 1)

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer)
        top_counts = pa.schema({"pretoken": pa.binary(), "n": pa.int64()}).empty_table()
        for texts in iter_text_chunks(batches):
            counts = pa.table(
                encoder.cut(texts)[0].value_counts().flatten(), schema=top_counts.schema
            )
            eligible = counts.filter(
                pc.less_equal(pc.binary_length(counts["pretoken"]), MAX_KEY_BYTES)
            )
            top_counts = _most_frequent(
                pa.concat_tables([top_counts, eligible]), 2 * entries
            )
        yield from top_counts.slice(0, candidates_per_task).to_batches()

    candidates = (
        to_keyed_texts(docs)
        .coalesce(n_tasks)
        .mapInArrow(find_top_k, "pretoken binary, n long")
        .toArrow()
    )
    pretokens = _most_frequent(candidates, entries)["pretoken"].combine_chunks()
    return LengthTable.of(
        pretokens, _encoded_lengths(get_worker_encoder(tokenizer), pretokens)
    )


def _most_frequent(counts: pa.Table, limit: int) -> pa.Table:
    totals = (
        counts.group_by("pretoken", use_threads=False)
        .aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n"})
    )
    return totals.take(pc.sort_indices(totals, [("n", "descending")])[:limit])


def _encoded_lengths(encoder: PretokenEncoder, pretokens: pa.Array) -> np.ndarray:
    return np.diff(flatten(encoder.encode(pretokens), ID_TYPE)[1])
