"""Helpers to read a landing directory as a stream and run the query until it catches up or is stopped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# By default Spark silently skips files over a week older than the newest one, which can happen with copied files.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``path`` as a stream. By default, each micro-batch includes all new files."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch and return the query once it has terminated.

    By default the query stops after processing all available data. With a ``trigger_interval`` such as
    ``"5 minutes"``, it keeps polling. ``checkpoint_dir`` tracks processed files, so the next call reads only new ones.
    An interrupted micro-batch is replayed on restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    ).option("checkpointLocation", checkpoint_dir)
    query = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
    query.awaitTermination()
    return query
