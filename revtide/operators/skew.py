"""Joins, ranking and deduplication that handle data skew, where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from revtide.functions.text import ColumnOrName
from revtide.sources.workspace import materialize

# A key with more rows than this is a hot key and is split across several tasks.
ROWS_PER_TASK = 50_000

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
SAMPLE_PER_TASK = 200

MAX_BROADCAST_ROWS = 200_000


def keep_greatest(
    rows: DataFrame, key: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order``. Each task shuffles only one row per key."""
    return _deduplicate_by(max_by, rows, key, order)


def keep_least(rows: DataFrame, key: Sequence[str], *order: ColumnOrName) -> DataFrame:
    """Deduplicate by key, keeping the row with the least ``order``. Each task shuffles only one row per key."""
    return _deduplicate_by(min_by, rows, key, order)


def _deduplicate_by(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in key))
    # Spark uses sort-based aggregation for rows with strings. A leading hash avoids most full key comparisons.
    grouped = rows.groupBy(xxhash64(*key), *key)
    return grouped.agg(agg_func(payload, struct(*order)).alias("kept")).select(
        *key, "kept.*"
    )


def repartition_small_scan(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition a scan with few splits across all cores before costly per-row work. Large scans aren't shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, row_id)
        if 0 < rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def partition_by_row_count(
    rows: DataFrame, key: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Repartition to about ``rows_per_task`` rows per partition, so larger inputs get more tasks, not larger ones.

    The first DataFrame keeps each key in one partition, so a later aggregation or join on it needs no extra shuffle.
    Hot keys, if any, go into a second DataFrame partitioned by all columns, so only they have to be shuffled again.
    Key sizes are estimated from a sample in a separate pass, so ``rows`` should be cheap to recompute.
    """
    fraction = min(SAMPLE_PER_TASK / rows_per_task, 1.0)
    key_counts = (
        rows.select(*key).sample(fraction, seed=0).groupBy(xxhash64(*key)).count()
    )
    tasks_per_key = col("count") / fraction / rows_per_task
    task_counts = (
        zeroifnull(ceil(F.sum(when(condition, tasks_per_key))))
        for condition in (tasks_per_key <= 1, tasks_per_key > 1)
    )
    n_regular_tasks, n_hot_tasks = key_counts.agg(*task_counts).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    hot_keys = find_hot_keys(rows, key, rows_per_task) if n_hot_tasks else None
    if hot_keys is None:
        return [
            (
                rows.repartition(max(n_regular_tasks, parallelism), *key)
                if n_regular_tasks > 1
                else rows
            )
        ]
    tagged_rows = _with_salt_counts(rows, key, hot_keys)
    regular_rows = tagged_rows.filter(col("_shares").isNull()).select(*rows.columns)
    hot_rows = tagged_rows.dropna(subset="_shares").select(*rows.columns)
    return [
        regular_rows.repartition(max(n_regular_tasks, parallelism), *key),
        hot_rows.repartition(max(n_hot_tasks, parallelism), *rows.columns),
    ]


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most ``max_rows``; otherwise let Spark pick the strategy."""
    return _count_and_broadcast(rows, max_rows)[1]


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return the ``_key_hash`` and salt bucket count (``_shares``) of each key too large for one task.

    Returns None if there are no hot keys. Key sizes are estimated from a sample. They only affect partitioning, so
    estimation errors never change a result.
    """
    fraction = min(SAMPLE_PER_TASK / rows_per_task, 1.0)
    sample_by_key = (
        rows.select(*key)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key).alias("_key_hash"))
    )
    salt_counts = sample_by_key.agg(
        ceil(count("*") / fraction / rows_per_task).alias("_shares")
    ).filter(col("_shares") > 1)
    n_keys, hot_keys = _count_and_broadcast(salt_counts, MAX_BROADCAST_ROWS)
    if not n_keys:
        return None
    return hot_keys if n_keys <= MAX_BROADCAST_ROWS else materialize(hot_keys)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a narrow lookup table, using a broadcast join if it is small and a salted join otherwise."""
    n_rows, broadcast_lookup = _count_and_broadcast(lookup, MAX_BROADCAST_ROWS)
    if n_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast_lookup, list(key), how)
    return salted_join(rows, lookup, key, row_id, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "inner",
    fan_out: int = 1,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left join with salting, for when a few join keys (including null) may hold most of ``rows``.

    Each hot key is split into a number of salt buckets proportional to its row count. Only the lookup rows of hot
    keys are replicated, once per bucket. ``fan_out`` is the approximate number of lookup rows per key.
    """
    hot_keys = find_hot_keys(rows, key, max(rows_per_task // fan_out, 1))
    return salted_join_with_hot_keys(rows, lookup, key, row_id, hot_keys, how, fan_out)


def salted_join_with_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: str,
    hot_keys: DataFrame | None,
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Run ``salted_join`` with ``hot_keys`` precomputed by ``find_hot_keys``."""
    join_keys = list(key)
    if hot_keys is not None:
        n_buckets = coalesce("_shares", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return _with_salt_counts(df, key, hot_keys).select(
                *df.columns, salt.alias("_salt")
            )

        # Include the partition ID in the hash so that even exact duplicates spread across buckets.
        rows = add_salt(rows, pmod(xxhash64(row_id, spark_partition_id()), n_buckets))
        lookup = add_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
        join_keys.append("_salt")
    if fan_out > 1:
        # Spark sizes a join by its input, so without an explicit repartition a high fan-out join gets too few tasks.
        rows = rows.repartition(_get_shuffle_partitions(rows), *join_keys)
        lookup = lookup.hint("merge")
    return rows.join(lookup, join_keys, how).drop("_salt")


def with_slices(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a ``slice`` column that range-partitions each hot key by ``order``, for use in window partitioning.

    Regular keys have a single slice, numbered 0. The slices of a hot key have positive numbers that increase with
    ``order``, and hold about ``rows_per_task`` rows each. Exact duplicates cannot be split across ranges, so the
    rows of hot keys are deduplicated.
    """
    hot_keys = find_hot_keys(rows, key, rows_per_task)
    if hot_keys is None:
        return rows.withColumn("slice", lit(0))
    tagged_rows = _with_salt_counts(rows, key, hot_keys)
    n_slices = hot_keys.agg(F.sum("_shares")).first()[0]
    regular_rows = tagged_rows.filter(col("_shares").isNull()).select(
        *rows.columns, lit(0).alias("slice")
    )
    hot_rows = (
        tagged_rows.dropna(subset="_shares")
        .select(*rows.columns)
        .distinct()
        .repartitionByRange(n_slices, *key, *order)
    )
    return regular_rows.unionByName(
        materialize(hot_rows.withColumn("slice", spark_partition_id() + 1))
    )


def with_rank(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    within: Sequence[ColumnOrName] = (),
    name: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Number rows from 1 in ``order``, globally or ``within`` groups, and optionally add each group's ``size``.

    Equivalent to ``row_number``, without forcing a whole group through one task. The rows are range-sorted across
    the cluster and checkpointed to keep their partitions stable. A window over one row per group and partition then
    computes each partition's row offset within the group.
    """
    sorted_rows = materialize(
        rows.orderBy(*within, *order).withColumns(
            {
                "_group": struct(*within) if within else lit(0),
                "_block": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy("_group", "_block").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    group_window = Window.partitionBy("_group")
    offsets = partition_stats.select(
        "_group",
        "_block",
        (F.sum("_rows").over(group_window.orderBy("_block")) - col("_last")).alias(
            "_shift"
        ),
        *([F.sum("_rows").over(group_window).alias(size)] if size else []),
    )
    return (
        sorted_rows.join(broadcast_if_small(offsets), ["_group", "_block"])
        .withColumn(name, (col("_place") + col("_shift")).cast("int"))
        .drop("_group", "_block", "_place", "_shift")
    )


def _count_and_broadcast(rows: DataFrame, max_rows: int) -> tuple[int, DataFrame]:
    """Return the row count, capped at ``max_rows + 1``, and the DataFrame, marked for broadcast if it fits."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return head.num_rows, rows
    return head.num_rows, broadcast(
        rows.sparkSession.createDataFrame(head, rows.schema)
    )


def _with_salt_counts(
    rows: DataFrame, key: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    return rows.withColumn("_key_hash", xxhash64(*key)).join(
        hot_keys, "_key_hash", "left"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
