"""Near-duplicate detection with SimHash and a meet-in-the-middle search.

Two fingerprints within Hamming distance d share a bit-flipped variant about d/2 from both. Each distinct
fingerprint therefore emits all its variants within half the distance, the variants are shuffled, and only
fingerprints that collide on a variant are compared. There are no false negatives.

An odd distance 2h + 1 has no midpoint, so one side must flip h + 1 bits. Of the bits in which two fingerprints differ,
one fingerprint has at least h + 1 set. The extra flip is therefore needed only when every flip clears a bit: for
distance 3, about 570 variants instead of 2,081.

Fingerprints are deduplicated first, so the number colliding on a variant is bounded by the size of its Hamming ball,
however large a group of duplicates is.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from revtide.llm.batches import (
    flatten,
    split_hash_ranges,
    run_start_mask,
    mix64,
    unflatten,
)
from revtide.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from revtide.llm.frames import (
    document_key,
    filter_by_keys,
    join_salted,
    to_keyed_texts,
    unique_column_name,
)
from revtide.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Approximate number of variants generated, and later sorted, at a time.
VARIANTS_PER_BUCKET = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``fingerprint`` as 16 hex digits, and its ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A connected component is
    identified by its smallest id, or null if all its ids are null. Texts without words, including nulls, have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    """
    return _with_component_leaders(docs, shingle_words, max_distance).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, the one with the smallest id, with its columns unchanged."""
    components = _with_component_leaders(docs, shingle_words, max_distance)
    key_counts = components.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = filter_by_keys(docs, duplicate_keys, "anti")
    duplicate_leaders = duplicate_keys.filter("leads")
    if not duplicate_leaders.count():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    leader_docs = filter_by_keys(docs, duplicate_leaders, "semi").withColumn(
        key_col, document_key()
    )
    return unique_docs.union(leader_docs.dropDuplicates([key_col]).drop(key_col))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_fingerprint_edges(
    distinct_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that give the same components as linking all close pairs.

    ``distinct_df`` must be unique on ``fingerprint``. A task's variants for one bucket are shuffled as a single row,
    each with the index of its flip mask, from which its fingerprint can be recovered. This costs ten bytes per variant.
    """
    radius = max_distance // 2
    masks = np.array(
        [
            sum(1 << b for b in bits)
            for n in range(max_distance - radius + 1)
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    has_extra_flip = np.bitwise_count(masks) > radius
    required_bits = masks * has_extra_flip
    mask_id_dtype = np.min_scalar_type(len(masks))
    expected_variants = float(
        (0.5 ** np.bitwise_count(required_bits).astype(float)).sum()
    )
    chunk_size = math.ceil(variants_per_bucket / expected_variants)
    n_buckets = distinct_df.count() // chunk_size + 1

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                fingerprints = (
                    batch["fingerprint"]
                    .slice(start, chunk_size)
                    .to_numpy()
                    .view(np.uint64)
                )
                row_ids, mask_ids = np.nonzero(
                    ~fingerprints[:, None] & required_bits == 0
                )
                variants = fingerprints[row_ids] ^ masks[mask_ids]
                hashes = mix64(variants)
                order = np.argsort(hashes)
                buckets, offsets = split_hash_ranges(hashes[order], n_buckets)
                cols = [
                    unflatten(variants[order], offsets),
                    unflatten(mask_ids.astype(mask_id_dtype)[order], offsets),
                ]
                yield pa.record_batch(
                    [buckets, *cols], names=["bucket", "variants", "flips"]
                )

    def build_bucket_edges(bucket: pa.Table) -> pa.Table:
        variants = flatten(bucket["variants"], "u8")[0]
        mask_ids = flatten(bucket["flips"], mask_id_dtype)[0]
        order = np.argsort(variants)
        is_run_start = run_start_mask(variants[order])
        hits = order[~(is_run_start & np.append(is_run_start[1:], True))]
        hits = hits[
            np.lexsort(
                (
                    variants[hits] ^ masks[mask_ids[hits]],
                    has_extra_flip[mask_ids[hits]],
                    variants[hits],
                )
            )
        ]
        # A fingerprint within half the distance of a variant is close to all others that collide on it. It sorts
        # first and acts as their representative, so a collision of n fingerprints yields n - 1 pairs.
        fingerprints = variants[hits] ^ masks[mask_ids[hits]]
        hubs = fingerprints[
            np.maximum.accumulate(np.arange(len(hits)) * run_start_mask(variants[hits]))
        ]
        is_match = (fingerprints != hubs) & (
            np.bitwise_count(fingerprints ^ hubs) <= max_distance
        )
        return build_star_edges(fingerprints[is_match], hubs[is_match])

    bucketed = distinct_df.select("fingerprint").mapInArrow(
        emit_variants, "bucket int, variants binary, flips binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(build_bucket_edges, EDGE_SCHEMA)


def _with_component_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and the key of its component's representative as ``leader``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint_udf = arrow_udf(compute_fingerprints, "long")
    hashed_docs = materialize(
        to_keyed_texts(docs).select("key", fingerprint_udf("text").alias("fingerprint"))
    )
    sort_key = struct(col("key.doc_id").isNull(), "key")
    # Each fingerprint expands to hundreds of variants, which Spark can't anticipate when it coalesces small partitions.
    grouped = hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct_df = materialize(
        grouped.repartition(
            hashed_docs.rdd.getNumPartitions() or 1, xxhash64("fingerprint")
        )
    )

    roots = connected_components(build_fingerprint_edges(distinct_df, max_distance))
    with_roots = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    leaders = with_roots.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    with_leaders = join_salted(
        with_roots.drop("first"), leaders, "root", "fingerprint"
    ).drop("root")
    return join_salted(hashed_docs, with_leaders, "fingerprint", "key")
