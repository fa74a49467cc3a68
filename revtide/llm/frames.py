"""DataFrame helpers for keying documents and joining results back to them on potentially skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, struct, xxhash64

from revtide.operators.skew import MAX_BROADCAST_ROWS
from revtide.sources.workspace import materialize

KEY_FIELD = "key struct<doc_id: bigint, content: bigint>"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def document_key(*content: str) -> Column:
    """Build a non-null key from ``doc_id`` and a hash of the text and ``content`` columns. Only duplicates share it."""
    key = struct(col("doc_id"), xxhash64(text_or_empty(), *content))
    return key.cast(KEY_FIELD.removeprefix("key "))


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document ``key`` and its ``text`` as UTF-8 bytes."""
    return docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )


def with_doc_id(results: DataFrame) -> DataFrame:
    """Replace the ``key`` column of per-document results with a leading ``doc_id`` column."""
    return results.select(
        "key.doc_id", *(name for name in results.columns if name != "key")
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_column(rows: DataFrame, row_id: str) -> Column:
    """Return a salt that spreads a key's rows across all shuffle partitions and is deterministic across retries."""
    return pmod(xxhash64(row_id), lit(4 * get_shuffle_partitions(rows)))


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table that is unique on ``key``, salting to spread hot keys across tasks.

    Each lookup row is replicated only for the salts that actually occur with its key, so rare keys need no extra
    copies and nothing is sampled or collected. ``rows`` is scanned twice.
    """
    salt_col = unique_column_name(rows, "salt")
    salted_rows = rows.withColumn(salt_col, salt_column(rows, row_id))
    salted_lookup = salted_rows.select(key, salt_col).distinct().join(lookup, key)
    return salted_rows.join(salted_lookup, [key, salt_col], how).drop(salt_col)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join a narrow lookup table, unique on ``key``. Use a broadcast join up to ``max_rows``, else a salted join."""
    lookup = materialize(lookup)
    if lookup.count() <= max_rows:
        return rows.join(broadcast(lookup), key, "left")
    return join_salted(rows, lookup, key, row_id, "left")


def filter_by_keys(
    docs: DataFrame, keys: DataFrame, how: str, *content: str
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against ``keys`` on ``document_key``, preserving the schema.

    The keys are counted first, so document text is shuffled only if there are too many keys to broadcast.
    """
    key_col = unique_column_name(docs, "listed_key")
    keys = materialize(keys.select(col("key").alias(key_col)))
    if keys.count() <= MAX_BROADCAST_ROWS:
        keys = broadcast(keys)
    return docs.join(keys, document_key(*content) == col(key_col), how)
