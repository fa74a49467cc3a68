"""Split a corpus into shards, minimizing the largest shard while keeping identical texts together.

Groups of identical texts are ordered by hash, which also randomizes the corpus order. A binary search finds the
smallest capacity at which greedy packing needs no more than the requested number of shards.

The groups stay on the cluster, in a table of their byte offsets. The driver holds only a sparse index of that table
and refines the few intervals that affect the result. The capacity is still the exact minimum.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from revtide.llm.frames import (
    salt_column,
    get_shuffle_partitions,
    unique_column_name,
    text_or_empty,
)
from revtide.sources.workspace import materialize

# Bytes counted for each row in addition to its text.
ROW_OVERHEAD_BYTES = 8

# One lookup in the offset table returns at most this many groups, or a few per shard if that is more.
GROUPS_PER_LOOKUP = 4096


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    row_overhead: int = ROW_OVERHEAD_BYTES,
    groups_per_look: int = GROUPS_PER_LOOKUP,
) -> DataFrame:
    """Add each row's ``size`` in bytes, zero-based ``shard``, and zero-based, contiguous ``slot`` within the shard.

    Existing columns with those names are replaced. Identical texts get consecutive slots in one shard, with null
    treated as empty, and duplicate rows each get their own slot. A group larger than an even share determines the
    capacity, and the other shards still split the rest evenly. With fewer groups than shards, the last ones are empty.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError(
            "There must be at least one shard, and a row takes at least one byte."
        )
    size = octet_length(text_or_empty()).cast("long") + row_overhead
    # A cell is a (group, salt) pair. Salting spreads the aggregation and numbering of a skewed group over many tasks.
    cell = struct(
        xxhash64(text_or_empty()).alias("group"),
        salt_column(docs, "doc_id").alias("salt"),
    )
    cells = docs.groupBy(cell.alias("cell")).agg(
        F.sum(size).alias("bytes"), F.count("*").alias("rows")
    )
    offsets_df, total_bytes = _compute_group_offsets(materialize(cells))

    def fetch_groups(offsets: np.ndarray) -> list:
        contains_offset = _count_below(offsets, col("end")) > _count_below(
            offsets, col("start")
        )
        return (
            offsets_df.filter("first_row = start_row")
            .filter(contains_offset)
            .drop("cell", "first_row")
            .collect()
        )

    index = GroupOffsetIndex(total_bytes, fetch_groups, groups_per_look)
    shard_starts = index.cuts(n_shards)
    shard = _count_below(np.array(shard_starts[1:], np.int64), col("start") + 1)
    slot = (
        col("first_row")
        - lit(np.array([index.rows_before[start] for start in shard_starts], np.int64))[
            shard
        ]
    )

    key = unique_column_name(docs, "cell")
    pos = unique_column_name(docs, "place")
    lookup = offsets_df.select(
        col("cell").alias(key),
        struct(shard.alias("shard"), slot.alias("slot")).alias(pos),
    )
    cell_rank = row_number().over(Window.partitionBy(key).orderBy("doc_id")) - 1
    joined = docs.withColumns({key: cell, "size": size}).join(lookup, key)
    return joined.withColumns(
        {"shard": col(pos)["shard"], "slot": col(pos)["slot"] + cell_rank}
    ).drop(key, pos)


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``docs`` as Parquet partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded = assign_shards(docs, n_shards)
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


class GroupOffsetIndex:
    """A sparse, lazily refined index over a sequence of groups spanning ``total_bytes``.

    ``fetch_groups`` returns the ``(start, end, start_row, end_row)`` of the groups containing the given byte offsets.
    The interval between two adjacent ``edges`` is either a single known group or unresolved (not yet fetched).
    """

    def __init__(
        self,
        total_bytes: int,
        fetch_groups: Callable[[np.ndarray], Iterable[tuple]],
        groups_per_look: int,
    ):
        self.total = total_bytes
        self.edges = sorted({0, total_bytes})
        self.rows_before = {0: 0}
        self._group_starts = set()
        self._groups_at = fetch_groups
        self._groups_per_look = groups_per_look

    def smallest_capacity(self, n_shards: int) -> int:
        capacities = range(self.total + 1)
        return bisect_left(
            capacities,
            True,
            -(-self.total // n_shards),
            key=lambda size: self._fits(size, n_shards),
        )

    def cuts(self, n_shards: int) -> list[int]:
        """Return the starting byte offset of each shard.

        Filling every shard to the minimum capacity would leave the last ones underfilled. Instead, each split uses the
        edge nearest an even share of the remaining bytes, among those that keep this and all later shards in capacity.
        """
        capacity = self.smallest_capacity(n_shards)
        while len(self.edges) <= 4 * n_shards and (
            unresolved := set(self.edges[:-1]) - self._group_starts
        ):
            self._look_closer(unresolved)
        edges, last = self.edges, len(self.edges) - 1
        lower_bounds = [last]
        for _ in range(n_shards - 1):
            lower_bounds.append(bisect_left(edges, edges[lower_bounds[-1]] - capacity))
        splits = [0]
        for n_remaining in range(n_shards - 1, 0, -1):
            start = edges[splits[-1]]
            low = min(max(lower_bounds[n_remaining], splits[-1] + 1), last)
            high = max(
                min(bisect_right(edges, start + capacity) - 1, last - n_remaining), low
            )
            target = start + (self.total - start) // (n_remaining + 1)
            upper = bisect_left(edges, target, low, high)
            splits.append(
                upper
                - (upper > low and target - edges[upper - 1] < edges[upper] - target)
            )
        return [edges[index] for index in splits]

    def _fits(self, capacity: int, n_shards: int) -> bool:
        """Check whether the groups fit, refining the index until the pessimistic and optimistic estimates agree."""
        while True:
            fits_pessimistic, pessimistic_unresolved = self._walk(
                capacity, n_shards, hopeful=False
            )
            fits_optimistic, optimistic_unresolved = self._walk(
                capacity, n_shards, hopeful=True
            )
            if fits_pessimistic == fits_optimistic:
                return fits_pessimistic
            self._look_closer(pessimistic_unresolved | optimistic_unresolved)

    def _walk(
        self, capacity: int, n_shards: int, hopeful: bool
    ) -> tuple[bool, set[int]]:
        """Fill shards greedily. Return whether everything fits and the starts of the unresolved intervals they end in.

        Splitting only at known edges can prove that the groups fit. With ``hopeful``, a split may fall anywhere in an
        unresolved interval, which can prove that they don't.
        """
        offset, unresolved = 0, set()
        for _ in range(n_shards):
            limit = min(offset + capacity, self.total)
            offset = self.edges[bisect_right(self.edges, limit) - 1]
            if offset < limit and offset not in self._group_starts:
                unresolved.add(offset)
                offset = limit if hopeful else offset
        return offset == self.total, unresolved

    def _look_closer(self, starts: set[int]) -> None:
        samples_per_interval = max(self._groups_per_look // len(starts), 4)
        intervals = [
            (start, self.edges[bisect_right(self.edges, start)])
            for start in sorted(starts)
        ]
        offsets = [
            np.arange(start, end, (end - start) // samples_per_interval + 1)
            for start, end in intervals
        ]
        for start, end, start_row, end_row in self._groups_at(np.concatenate(offsets)):
            self._group_starts.add(start)
            self.rows_before |= {start: start_row, end: end_row}
        self.edges = sorted({*self.rows_before, self.total})


def _compute_group_offsets(cells: DataFrame) -> tuple[DataFrame, int]:
    """Return a table of each cell's first row and its group's byte and row ranges, along with the total bytes.

    Running totals are computed within equal-width hash ranges, then offset by the totals of the preceding ranges.
    """
    n_ranges = 8 * get_shuffle_partitions(cells)
    cells = cells.withColumn(
        "range", shiftright((shiftright("cell.group", 32) + (1 << 31)) * n_ranges, 32)
    )
    totals = cells.groupBy("range").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )
    totals = totals.toArrow().sort_by("range")
    sums = {name: totals[name].to_numpy() for name in ("bytes", "rows")}
    prefix_sums = pa.table(
        {"range": totals["range"]}
        | {f"{name}_before": n.cumsum() - n for name, n in sums.items()}
    )

    group_window = Window.partitionBy("range").orderBy("cell.group")
    cell_window = Window.partitionBy("range").orderBy("cell.group", "cell.salt")

    def running_total(name: str, window: Window) -> Column:
        return col(f"{name}_before") + F.sum(name).over(window)

    def total_before_group(name: str) -> Column:
        return running_total(name, group_window) - F.sum(name).over(
            Window.partitionBy("range", "cell.group")
        )

    joined = cells.join(
        broadcast(cells.sparkSession.createDataFrame(prefix_sums)), "range"
    ).repartition("range")
    offsets_df = joined.select(
        "cell",
        (running_total("rows", cell_window) - col("rows")).alias("first_row"),
        total_before_group("bytes").alias("start"),
        running_total("bytes", group_window).alias("end"),
        total_before_group("rows").alias("start_row"),
        running_total("rows", group_window).alias("end_row"),
    )
    return materialize(offsets_df), int(sums["bytes"].sum())


def _count_below(sorted_values: np.ndarray, limit: Column) -> Column:
    def count(limits: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(sorted_values, limits.to_numpy()), pa.int32())

    return arrow_udf(count, "int")(limit)
