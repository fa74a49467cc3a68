"""Versioned Parquet tables that are updated incrementally through atomic commits."""

import hashlib
import json
import math
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from revtide.schemas import FACT_COLUMNS, FACT_KEY, FACT_SCHEMA
from revtide.sources.versions import VersionedFolder
from revtide.sources.workspace import materialize

# An append compacts any partition that is spread over at least this many directories.
MAX_FOLDERS_PER_PART = 16

# Key joins and writes both sort. With the session's fixed shuffle partition count, each sort would grow with the table.
ROWS_PER_SORT = 250_000


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).to(struct_type).limit(0)


class StoredTable:
    """A table with a unique ``key``, partitioned by ``part``, a low-cardinality SQL expression such as the month.

    A commit reads and writes only the affected partitions. It may also record ``progress`` metadata, such as the last
    run applied, which is published atomically with the rows. Before its first commit, the table contains the
    ``initial`` rows, if any. These are written with the next commit, as are rows stored under a different partitioning.
    The table is not created until it has at least one row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: str,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._layout = part
        self._part = expr(part).cast("string")
        self._folder = VersionedFolder(spark, path)
        if not self.version and self._folder.holds_plain_files():
            raise FileExistsError(
                f"{path} holds other files, which a table there would hide. Choose a new folder."
            )
        self._unwritten = (
            None if initial is None or self.version else initial.to(self.schema)
        )
        if self.version and self._folder.note.get("layout") != part:
            self._unwritten = self.read()

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._folder.version

    @property
    def progress(self) -> dict:
        return self._folder.note.get("progress", {})

    @property
    def parts(self) -> dict[str, list[str]]:
        """A mapping from each partition value to its current data directories."""
        return self._folder.note.get("parts", {})

    @property
    def state(self) -> str | None:
        """A fingerprint that changes whenever the stored rows may have changed; None before the first write."""
        return (
            hashlib.sha256(json.dumps(self.parts, sort_keys=True).encode()).hexdigest()
            if self.version
            else None
        )

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if self._unwritten is not None:
            return (
                self._unwritten
                if parts is None
                else self._unwritten.filter(self._is_among(parts))
            )
        selected_dirs = [
            subdirs
            for part, subdirs in self.parts.items()
            if parts is None or part in parts
        ]
        paths = [
            f"{self._folder.path}/{subdir}"
            for subdirs in selected_dirs
            for subdir in subdirs
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [part for (part,) in rows.select(self._part).distinct().collect()]

    def append(self, rows: DataFrame, **progress) -> None:
        """Append rows whose keys are known to be new, compacting any fragmented partitions."""
        fragmented_parts = [
            part
            for part, subdirs in self.parts.items()
            if len(subdirs) >= MAX_FOLDERS_PER_PART
        ]
        if fragmented_parts:
            rows = self.read(fragmented_parts).union(rows.to(self.schema))
        self.replace(rows, fragmented_parts, **progress)

    def insert_unseen(self, rows: DataFrame, **progress) -> None:
        """Insert the rows whose key is not in the table yet. ``rows`` must not contain duplicate keys."""
        rows = materialize(rows)
        affected_parts = self.parts_of(rows)
        if affected_parts or progress or self._unwritten is not None:
            # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions of them.
            existing_keys_df = self._keys_of(
                self.read(affected_parts), joined_with=rows
            ).hint("merge")
            self.append(
                materialize(rows.join(existing_keys_df, self.key, "left_anti")),
                **progress,
            )

    def upsert(self, rows: DataFrame, **progress) -> DataFrame:
        """Upsert ``rows`` by key, replacing matched rows in full, and return them as a checkpointed DataFrame."""
        rows = materialize(rows.to(self.schema))
        affected_parts = self.parts_of(rows)
        if affected_parts or progress or self._unwritten is not None:
            existing_df = self.read(affected_parts)
            unchanged_df = existing_df.join(
                self._keys_of(rows, joined_with=existing_df), self.key, "left_anti"
            )
            self.replace(unchanged_df.unionByName(rows), affected_parts, **progress)
        return rows

    def replace(
        self, rows: DataFrame, parts: Collection[str] | None = None, **progress
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        rows = rows.to(self.schema)
        if self._unwritten is not None and parts is not None:
            rows, parts = (
                self._unwritten.filter(~self._is_among(parts)).union(rows),
                None,
            )
        part_dirs = {
            part: subdirs
            for part, subdirs in self.parts.items()
            if parts is not None and part not in parts
        }
        version_dir = self._folder.new_subfolder()
        written_dirs = self._write(rows, version_dir)
        for part, subdir in written_dirs.items():
            part_dirs[part] = [*part_dirs.get(part, ()), subdir]
        manifest = {
            "layout": self._layout,
            "parts": part_dirs,
            "progress": self.progress | progress,
        }
        if manifest != self._folder.note and (part_dirs or self.version):
            self._folder.publish(manifest)
        self._folder.expire([version_dir, *written_dirs.values()])
        self._unwritten = None

    def _is_among(self, parts: Collection[str]) -> Column:
        return expr(
            f"CAST({self._layout} AS STRING) IN ({', '.join(map(repr, ['', *parts]))})"
        )

    def _keys_of(self, rows: DataFrame, joined_with: DataFrame) -> DataFrame:
        """Return the keys of ``rows`` in enough partitions for both join sides. Spark shuffles the other to match."""
        keys_df = rows.select(*self.key)
        num_partitions = _estimate_sort_partitions(
            keys_df.union(joined_with.select(*self.key))
        )
        return (
            keys_df.repartition(num_partitions, *self.key)
            if num_partitions
            else keys_df
        )

    def _write(self, rows: DataFrame, version_dir: str) -> dict[str, str]:
        """Write ``rows`` and return each written partition's directory. Key ranges split large ones across tasks."""
        df = rows.withColumn("part", self._part)
        sort_cols = ("part", *self.key)
        if num_partitions := _estimate_sort_partitions(rows):
            sorted_df = df.repartitionByRange(
                num_partitions, *sort_cols
            ).sortWithinPartitions(*sort_cols)
        else:
            sorted_df = df.orderBy(*sort_cols)
        sorted_df.write.partitionBy("part").parquet(
            f"{self._folder.path}/{version_dir}"
        )
        dir_names = (
            name for name in self._folder.names(version_dir) if name.startswith("part=")
        )
        return {
            name.removeprefix("part="): f"{version_dir}/{name}" for name in dir_names
        }


class RevenueStore(StoredTable):
    """The revenue fact table, with one row per company and month, partitioned by month.

    Rows from the update feed keep their ``fetched_at`` and ``update_id``, so that a stale, late-arriving update
    cannot overwrite them.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        schema = f"{FACT_SCHEMA}, fetched_at timestamp_ntz, update_id bigint"
        super().__init__(spark, path, schema, FACT_KEY, "date", initial)

    def facts(self) -> DataFrame:
        return self.read().select(*FACT_COLUMNS)

    def months(self) -> DataFrame:
        """Return every stored month in a ``date`` column, using partition metadata to avoid a table scan."""
        if self._unwritten is not None:
            return self._unwritten.select("date")
        return self.spark.createDataFrame(
            pa.table({"date": pa.array(list(self.parts), pa.string())})
        )


def _estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Return the partition count for sorting ``rows``, or None if they fit in one task and any partitioning works."""
    min_partitions = math.ceil(rows.count() / ROWS_PER_SORT)
    return (
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )
