"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

All training n-grams are counted, with no pruning. Tasks pre-aggregate their counts and shuffle them by hash range.
Each range becomes one shard of the filter, sized to its contents. A shard also stores exact unigram counts, which
provide a baseline free of quantization error and false positives.

Text is tokenized on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Each token is identified
by a 63-bit hash. The hash width for higher-order n-grams grows with the corpus, and is just large enough to keep
collisions far rarer than the filter's false positives. Hashes are sorted and delta-encoded for the shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from revtide.llm import varints
from revtide.llm.batches import (
    CHUNK_BYTES,
    WHITESPACE,
    TextBatch,
    to_bytes_list,
    iter_text_chunks,
    flatten,
    split_hash_ranges,
    run_start_mask,
    mix64,
    split_words,
    to_text_batch,
)
from revtide.llm.bloom import LogFrequencyFilter
from revtide.llm.frames import KEY_FIELD, to_keyed_texts, with_doc_id
from revtide.sources.workspace import materialize

ORDER = 2

# Interpolation weight of a token's longest context; the remaining weight goes to the lower orders.
CONTEXT_WEIGHT = 0.4

# Bytes of training text per model shard.
TEXT_BYTES_PER_SHARD = 16 << 20

# Models up to this size are broadcast, with one copy per Python worker. Larger models stay distributed.
MAX_BROADCAST_BYTES = 192 << 20

# Scoring uses roughly 40x the chunk size in memory, in addition to the model.
SCORING_CHUNK_BYTES = 1 << 20

KEYS_SCHEMA = "shard int, spare_bits int, keys binary"
SCORE_SCHEMA = (
    f"{KEY_FIELD}, n_tokens long, n_known long, base_score double, score double"
)

# Arbitrary keys for the start- and end-of-text tokens. A key's lowest bit is 0 for unigrams and 1 for higher orders.
_START = 0x5D1F0A7C93E2B468
_END = 0xA36C41F8D07B925E


@dataclass(frozen=True)
class ModelSpec:
    """Model metadata that tasks need besides the shards. Higher-order keys have their lowest ``spare_bits`` set to 1."""

    order: int
    spare_bits: int
    context_weight: float
    filter: LogFrequencyFilter
    n_shards: int
    n_texts: int
    n_tokens: int
    n_distinct: int


class LanguageModel(NamedTuple):
    """A trained model. ``shards`` has one row per ``shard``: filter ``bits``, sorted ``words`` and varint ``counts``."""

    design: ModelSpec
    shards: DataFrame
    n_bytes: int


def train_language_model(
    docs: DataFrame,
    order: int = ORDER,
    context_weight: float = CONTEXT_WEIGHT,
    bloom: LogFrequencyFilter = LogFrequencyFilter(),
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in ``docs``, including duplicate rows."""
    if order < 1 or not 0 <= context_weight < 1:
        raise ValueError(
            "The order must be 1 or more, and the context's weight at least 0 and below 1."
        )
    texts = to_keyed_texts(docs)
    n_texts, text_bytes = _measure_texts(texts)
    n_shards = text_bytes // text_bytes_per_shard + 1
    max_ngrams = text_bytes // 2 * (order - 1)
    spare_bits = max(64 - max_ngrams.bit_length() - bloom.bits_per_entry, 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for rows, offsets, counts in _partition_keys_by_shard(
                _ngram_keys(chunk, order, spare_bits)[0], spare_bits, n_shards
            ):
                yield rows.append_column("counts", varints.encode(counts, offsets))

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_counts(batches)
        words = keys[keys & 1 == 0]
        word_counts = counts[keys & 1 == 0]
        yield pa.record_batch(
            {
                "shard": pa.array([group_key[0]]),
                "bits": [bloom.build(keys, counts)],
                "words": [words.tobytes()],
                "counts": varints.encode(word_counts, np.array([0, len(words)])),
                "n_tokens": [int(word_counts.sum())],
            }
        )

    partial_counts = texts.mapInArrow(count_ngrams, f"{KEYS_SCHEMA}, counts binary")
    schema = "shard int, bits binary, words binary, counts binary, n_tokens long"
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(build_shard, schema)
    )
    totals = shards.agg(
        F.sum("n_tokens"), F.sum(length("words")), F.sum(length("bits"))
    ).first()
    n_tokens, word_bytes, filter_bytes = (total or 0 for total in totals)
    design = ModelSpec(
        order,
        spare_bits,
        context_weight,
        bloom,
        n_shards,
        n_texts,
        n_tokens,
        word_bytes // 8,
    )
    return LanguageModel(design, shards.drop("n_tokens"), filter_bytes + 2 * word_bytes)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), scores and ``perplexity``.

    ``score`` is the text's log10 probability under the model, which recursively interpolates each order with the next
    lower one, down to add-one smoothed unigrams. ``base_score`` uses only exact unigram counts with add-one smoothing.
    Null or empty text is scored as a single end-of-text token, and duplicate rows are each scored. A model trained on
    an empty corpus scores every text 0.

    The model is broadcast if it fits in ``max_broadcast_bytes``. Otherwise the n-grams are shuffled to its shards,
    which gives identical results.
    """
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    scores = with_doc_id(score_fn(to_keyed_texts(docs), model.design, model.shards))
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _score_by_broadcast(
    texts: DataFrame, design: ModelSpec, shards: DataFrame
) -> DataFrame:
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        _concat_shards(design, shards)
    )

    def lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets, bits, words, counts = broadcast_model.value
        shard_ids, key_offsets = split_hash_ranges(keys, design.n_shards)
        key_shard_ids = np.repeat(shard_ids, np.diff(key_offsets))
        levels = design.filter.probe(
            bits, keys, offsets[key_shard_ids], np.diff(offsets)[key_shard_ids]
        )
        return levels, _lookup_unigram_counts(keys, words, counts)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        return (
            _score_batch(chunk, design, lookup_keys)
            for chunk in iter_text_chunks(batches, SCORING_CHUNK_BYTES)
        )

    return texts.mapInArrow(score_partition, SCORE_SCHEMA)


def _concat_shards(design: ModelSpec, shards: DataFrame) -> tuple[np.ndarray, ...]:
    """Collect the shards to the driver. Return each filter's byte offset and the concatenated bits, words and counts."""
    sizes = np.zeros((design.n_shards + 1, 2), np.int64)
    for shard_id, n_bytes, word_bytes in shards.select(
        "shard", length("bits"), length("words")
    ).collect():
        sizes[shard_id + 1] = n_bytes, word_bytes // 8
    offsets, word_offsets = sizes.cumsum(axis=0).T
    bits = np.empty(offsets[-1], np.uint8)
    words = np.empty(word_offsets[-1], np.uint64)
    counts = np.empty(len(words), np.min_scalar_type(design.n_tokens))
    for row in shards.coalesce(design.n_shards).toLocalIterator():
        bits_slice, words_slice = (
            slice(*bounds[row["shard"] :][:2]) for bounds in (offsets, word_offsets)
        )
        bits[bits_slice] = np.frombuffer(row["bits"], np.uint8)
        words[words_slice] = np.frombuffer(row["words"], np.uint64)
        counts[words_slice] = varints.decode(pa.array([row["counts"]]))[0]
    return offsets, bits, words, counts


def _score_by_shuffle(
    texts: DataFrame, design: ModelSpec, shards: DataFrame
) -> DataFrame:
    """Score texts in blocks, sending each block's distinct n-grams to their shards in one batched lookup."""
    text_bytes = _measure_texts(texts)[1]
    # Replicate each shard (one replica per "lane") when there is much more text to score than it was trained on.
    n_blocks = text_bytes // CHUNK_BYTES + 1
    n_replicas = text_bytes // (2 * TEXT_BYTES_PER_SHARD * design.n_shards) + 1

    def to_single_batch(block: pa.Table) -> TextBatch:
        return to_text_batch(block.combine_chunks().to_batches()[0])

    def build_requests(group_key: tuple, block: pa.Table) -> pa.Table:
        keys, _ = _ngram_keys(to_single_batch(block), design.order, design.spare_bits)
        rows = pa.Table.from_batches(
            rows
            for rows, _, _ in _partition_keys_by_shard(
                keys, design.spare_bits, design.n_shards
            )
        )
        return rows.append_column("block", pa.repeat(group_key[0], len(rows)))

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        keys, offsets = _unpack_keys(requests)
        bits = flatten(shard["bits"])[0]
        words = flatten(shard["words"], "u8")[0]
        levels = design.filter.probe(
            bits, keys, np.zeros(len(keys), np.int64), np.full(len(keys), len(bits))
        )
        counts = _lookup_unigram_counts(keys, words, varints.decode(shard["counts"])[0])
        word_offsets = np.searchsorted(np.flatnonzero(keys & 1 == 0), offsets)
        response_columns = {
            "levels": varints.encode(levels, offsets),
            "counts": varints.encode(counts, word_offsets),
        }
        return pa.table(
            {name: requests[name] for name in ("block", "shard", "spare_bits")}
            | response_columns
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unigrams_first = responses.sort_by(
                [("spare_bits", "ascending"), ("shard", "ascending")]
            )
            levels = np.empty(len(keys), np.uint16)
            levels[np.argsort(keys & 1 == 1, kind="stable")] = varints.decode(
                unigrams_first["levels"]
            )[0]
            return levels, varints.decode(unigrams_first["counts"])[0].view(np.int64)

        return pa.Table.from_batches(
            [_score_batch(to_single_batch(block), design, lookup_keys)]
        )

    blocks = texts.withColumn("block", pmod(xxhash64("key"), lit(n_blocks))).groupBy(
        "block"
    )
    requests = blocks.applyInArrow(build_requests, f"{KEYS_SCHEMA}, block long")
    requests = requests.withColumn("lane", col("block") % n_replicas)
    shard_replicas = shards.withColumn(
        "lane", explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        shard_replicas.groupBy("shard", "lane")
    )
    responses = cogrouped.applyInArrow(
        probe_shard,
        "block long, shard int, spare_bits int, levels binary, counts binary",
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, SCORE_SCHEMA
    )


def _measure_texts(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and total bytes, including a small per-row overhead for the key and end-of-text token."""
    n_texts, text_bytes = texts.agg(count("*"), F.sum(length("text") + 16)).first()
    return n_texts, text_bytes or 0


def _ngram_keys(
    texts: TextBatch, order: int, spare_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram keys and each text's start offset. Row n holds the key of the (n + 1)-gram ending at each token."""
    words, offsets = split_words(texts, WHITESPACE)
    encoded_words = words.dictionary_encode()
    hashes = (
        np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(encoded_words.dictionary)), np.uint64
        )
        << 1
    )
    keys = [np.insert(hashes[encoded_words.indices.to_numpy()], offsets[1:], _END)]
    text_starts = offsets[:-1] + np.arange(len(texts.keys))
    for n in range(1, order):
        keys.append(
            mix64(
                mix64(_shift_within_texts(keys[-1], text_starts, _START + n)) + keys[0]
            )
            | 1
        )
    return (
        np.stack(
            [keys[0], *(ngram_keys | (1 << spare_bits) - 1 for ngram_keys in keys[1:])]
        ),
        text_starts,
    )


def _partition_keys_by_shard(
    keys: np.ndarray, spare_bits: int, n_shards: int
) -> Iterator[tuple]:
    """Yield per-shard rows of distinct keys, their offsets and each key's count, for unigrams and then higher orders."""
    for group_keys, group_spare_bits in (keys[0], 0), (keys[1:], spare_bits):
        distinct_keys, counts = np.unique(group_keys, return_counts=True)
        shard_ids, offsets = split_hash_ranges(distinct_keys, n_shards)
        columns = [
            shard_ids,
            np.full_like(shard_ids, group_spare_bits),
            varints.encode_sorted(distinct_keys >> group_spare_bits, offsets),
        ]
        yield pa.record_batch(
            columns, names=["shard", "spare_bits", "keys"]
        ), offsets, counts


def _unpack_keys(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows from ``_partition_keys_by_shard`` into keys, with spare bits restored, and per-row offsets."""
    high_bits, offsets = varints.decode_sorted(rows["keys"])
    spare_bits = np.repeat(
        rows["spare_bits"].to_numpy().astype(np.uint8), np.diff(offsets)
    )
    return (high_bits + 1 << spare_bits) - 1, offsets


def _shift_within_texts(
    values: np.ndarray, text_starts: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[text_starts] = fill_value
    return shifted


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial counts one batch at a time, returning the sorted distinct keys and their totals."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, _unpack_keys(batch)[0]])
        counts = np.concatenate(
            [counts, varints.decode(batch["counts"])[0].view(np.int64)]
        )
        sort_order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[sort_order]))
        keys = keys[sort_order[run_starts]]
        counts = np.add.reduceat(counts[sort_order], run_starts)
    return keys, counts


def _lookup_unigram_counts(
    keys: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the exact count of each unigram in ``keys``, or 0 if it is out of vocabulary."""
    unigram_keys = keys[keys & 1 == 0]
    if not len(words):
        return np.zeros(len(unigram_keys), np.int64)
    positions = np.searchsorted(words[:-1], unigram_keys)
    return counts[positions].astype(np.int64) * (words[positions] == unigram_keys)


def _score_batch(
    texts: TextBatch, design: ModelSpec, lookup_keys: Callable[[np.ndarray], tuple]
) -> pa.RecordBatch:
    keys, text_starts = _ngram_keys(texts, design.order, design.spare_bits)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    levels, word_counts = lookup_keys(distinct_keys)
    exact_counts = word_counts[(np.cumsum(distinct_keys & 1 == 0) - 1)[inverse[0]]]
    estimated_counts = np.minimum(design.filter.counts_of(levels), design.n_tokens)
    smoothed_total = design.n_tokens + design.n_distinct + 1

    counts = estimated_counts[inverse[0]]
    probability = (counts + 1) / smoothed_total
    for ngram_indices in inverse[1:]:
        context_counts = _shift_within_texts(counts, text_starts, design.n_texts)
        # An n-gram can't be more frequent than its prefix or suffix. This cap corrects most Bloom filter false positives.
        counts = np.minimum(
            estimated_counts[ngram_indices], np.minimum(counts, context_counts)
        )
        weight = design.context_weight * (context_counts > 0)
        probability = (
            weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probability
        )

    token_metrics = {
        "n_tokens": np.ones_like(exact_counts),
        "n_known": np.sign(exact_counts),
        "base_score": np.log10((exact_counts + 1) / smoothed_total),
        "score": np.log10(probability),
    }
    return pa.record_batch(
        {"key": texts.keys}
        | {name: np.add.reduceat(x, text_starts) for name, x in token_metrics.items()}
    )
