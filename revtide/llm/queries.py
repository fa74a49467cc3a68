"""Named queries that run the text operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_sort, col, crc32, lit, sha2, size

from revtide.llm import (
    decontamination,
    language_model,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    warc,
)
from revtide.llm.frames import text_or_empty
from revtide.llm.pretokens import resolve_tokenizer_path
from revtide.llm.token_counts import count_tokens
from revtide.operators.skew import repartition_small_scan
from revtide.sources.inputs import table_path
from revtide.sources.workspace import make_temp_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

N_SHARDS = 24

# Documents are assigned to folds by the CRC-32 of their id. The language model trains on all but the held-out fold.
N_FOLDS = 7
HELD_OUT_FOLD = 2


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return the records read back from them."""
    warc_dir = make_temp_path(spark, "warc")
    warc.write_warc(read_text_table(spark, data_dir, "pages"), warc_dir)
    records = warc.extract_page_records(warc.read_warc(spark, warc_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the thresholds for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality.evaluate_quality(_read_documents(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap benchmark passages, and a digest of the matched item ids."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    item_ids = array_sort(col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so both change with the shard count."""
    docs = read_text_table(spark, data_dir, "documents")
    with_checksum = docs.select(
        "doc_id", "text", crc32(text_or_empty().cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(with_checksum, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        _read_documents(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    return packing.place_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    return simhash.find_near_duplicates(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license family that each document declares, if any."""
    model = licenses.train_license_model(licenses.build_notice_examples(spark))
    return licenses.scan_licenses(_read_documents(spark, data_dir), model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained on all but the held-out fold."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS
    ).eqNullSafe(HELD_OUT_FOLD)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.design.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_text_table(spark, data_dir, "documents"), "doc_id"
    )
