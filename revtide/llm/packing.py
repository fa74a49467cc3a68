"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of a fixed expected size,
and each group is packed independently by bin completion, so per-group memory and search time don't grow with the
corpus. A single pass would waste about half a sequence per group, so under-filled sequences are regrouped and repacked
until the remaining ones fit in one group.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from revtide.llm.batches import iter_text_chunks, flatten, unflatten
from revtide.llm.bin_completion import pack_bins
from revtide.llm.frames import (
    KEY_FIELD,
    to_keyed_texts,
    unique_column_name,
    with_doc_id,
)
from revtide.llm.pretokens import ID_TYPE, broadcast_tokenizer, get_worker_encoder
from revtide.sources.workspace import materialize

# Chunks are small because each worker holds the tokenizer and its cache in memory alongside the chunk's arrays.
TOKENIZING_CHUNK_BYTES = 1 << 20

PIECES_PER_GROUP = 2048

# Minimum expected under-filled sequences per group, regardless of piece count, so that a group has some to merge.
SEQUENCES_PER_GROUP = 8

# Bin completions to try per group before returning the best packing so far, which is never worse than best fit.
SEARCH_STEPS = 2000


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Split documents with ``tokenize_into_pieces`` and assign the pieces to sequences with ``place_pieces``."""
    return place_pieces(
        tokenize_into_pieces(docs, tokenizer_path, capacity, end_id), capacity
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``capacity`` ids; the last may be shorter.

    Each piece has its ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document's ids, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only the end id,
    and duplicate rows yield duplicate pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_worker_encoder(tokenizer)
        for texts in iter_text_chunks(batches, TOKENIZING_CHUNK_BYTES):
            ids, doc_offsets = encoder.token_ids(texts)
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            doc_idx = np.repeat(
                np.arange(len(texts.keys)), -(-np.diff(doc_offsets) // capacity)
            )
            piece_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            offsets = np.append(doc_offsets[doc_idx] + piece_idx * capacity, len(ids))
            columns = {
                "key": texts.keys.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
            }
            yield pa.record_batch(
                columns | {"length": np.diff(offsets), "ids": unflatten(ids, offsets)}
            )
        pa.default_memory_pool().release_unused()

    schema = f"{KEY_FIELD}, piece int, start long, length long, ids binary"
    return with_doc_id(to_keyed_texts(docs).mapInArrow(tokenize_batches, schema))


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Assign each row of ``doc_id``, ``piece`` and ``length`` a ``sequence_id`` and an ``offset``, leaving no gaps.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are passed through; drop the token ids
    first if only the placements are needed. Pieces of equal length are ordered by ``doc_id`` and ``piece``, so the
    result doesn't depend on row order or partitioning. A length outside 1 to ``capacity`` raises an error.
    """
    row_id_col = unique_column_name(pieces, "row")
    row_hash_col = unique_column_name(pieces, "row_hash")
    helper_cols = {
        row_id_col: monotonically_increasing_id(),
        row_hash_col: xxhash64("*"),
    }
    # Checkpoint to keep the row ids stable: only narrow rows are packed, and the placements are joined back by row id.
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumns(helper_cols))
    narrow = pieces.select(
        col(row_id_col).alias("row"),
        col(row_hash_col).alias("row_hash"),
        "doc_id",
        "piece",
        "length",
    )
    placements = _plan_placements(
        narrow, capacity, pieces_per_group, search_steps
    ).withColumnRenamed("row", row_id_col)
    return pieces.join(placements, row_id_col).drop(row_id_col, row_hash_col)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``input_ids``, and its pieces' ``doc_ids`` and ``offsets`` for masking."""

    def decode_ids(sequences: pa.Array) -> pa.Array:
        ids, offsets = flatten(sequences, ID_TYPE)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            arrow_udf(decode_ids, "array<int>")(concatenated_ids).alias("input_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _plan_placements(
    pieces: DataFrame, capacity: int, pieces_per_group: int, search_steps: int
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each ``row``, starting from one sequence per piece."""
    n_groups = max(-(-pieces.count() // pieces_per_group), 1)
    initial = pieces.withColumns(
        {"sequence_id": col("row"), "offset": lit(0).cast("long"), "reopen": lit(True)}
    )
    packed = _pack_groups(initial, col("row_hash"), n_groups, 0, capacity, search_steps)
    reopen, finalized = col("reopen"), []
    while n_groups > 1:
        totals = packed.agg(
            count_if(reopen),
            count_if(reopen & (col("offset") == 0)),
            F.max("sequence_id"),
        )
        n_pieces, n_sequences, last_id = totals.first()
        n_groups = max(
            min(-(-n_pieces // pieces_per_group), n_sequences // SEQUENCES_PER_GROUP), 1
        )
        finalized.append(packed.filter(~reopen))
        underfilled = packed.filter(reopen)
        packed = _pack_groups(
            underfilled,
            xxhash64("sequence_id"),
            n_groups,
            last_id + 1,
            capacity,
            search_steps,
        )
    return reduce(DataFrame.unionByName, finalized, packed).select(
        "row", "sequence_id", "offset"
    )


def _pack_groups(
    pieces: DataFrame,
    group_hash: Column,
    n_groups: int,
    first_id: int,
    capacity: int,
    search_steps: int,
) -> DataFrame:
    """Repack each group into sequences numbered from ``first_id``, and set ``reopen`` on those to pack again.

    A group keeps its existing packing if the new one would use more sequences.
    """

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "row_hash")]
        )
        lengths = group["length"].to_pylist()
        sequence_idx, offsets = _compute_placements(lengths, capacity, search_steps)
        _, previous_idx = np.unique(
            group["sequence_id"].to_numpy(), return_inverse=True
        )
        if previous_idx.max() < sequence_idx.max():
            sequence_idx = previous_idx
            offsets = group["offset"].to_numpy()
        placements = {
            "sequence_id": first_id + sequence_idx * n_groups + key[0].as_py(),
            "offset": offsets,
            "reopen": _is_underfilled(np.bincount(sequence_idx, lengths), capacity)[
                sequence_idx
            ],
        }
        return pa.table(dict(zip(group.column_names, group.columns)) | placements)

    return materialize(
        pieces.groupBy(pmod(group_hash, lit(n_groups))).applyInArrow(
            pack_group, pieces.schema
        )
    )


def _is_underfilled(token_counts: np.ndarray, capacity: int) -> np.ndarray:
    """Flag non-full sequences in the emptier half. Halving guarantees termination even if nothing can be merged."""
    ranks = np.argsort(np.argsort(token_counts, kind="stable"))
    return (token_counts < capacity) & (2 * ranks < len(token_counts))


def _compute_placements(
    lengths: list[int], capacity: int, search_steps: int
) -> np.ndarray:
    """Return a two-row array with each piece's sequence index and its offset in that sequence."""
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    rows_by_length = defaultdict(list)
    for row in reversed(range(len(lengths))):
        rows_by_length[lengths[row]].append(row)
    full_bins = [[capacity]] * len(rows_by_length[capacity])
    packed_bins = pack_bins(
        [length for length in lengths if length < capacity], capacity, search_steps
    )
    placements = np.empty((2, len(lengths)), np.int64)
    for sequence_idx, sequence in enumerate(full_bins + packed_bins):
        offset = 0
        for length in sequence:
            placements[:, rows_by_length[length].pop()] = sequence_idx, offset
            offset += length
    return placements
