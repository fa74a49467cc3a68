"""Replay existing tables through the streaming jobs to backfill in several micro-batches."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, least, lit

from revtide.operators.batches import Landing
from revtide.operators.skew import ROWS_PER_TASK, broadcast_if_small, with_rank
from revtide.sources.files import Folder
from revtide.streaming.feed import read_feed
from revtide.streaming.responses import union_responses, read_responses

REPLAY_BATCHES = 3


def replay_feed(
    updates_df: DataFrame, staging_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return the updates as a stream of approximately ``num_batches`` micro-batches.

    A micro-batch consists of whole files, and the source table may have any number of them, so the rows are first
    rewritten to a new ``staging_dir`` in suitably sized files. A live feed doesn't need this copy; see ``read_feed``.
    """
    spark = updates_df.sparkSession
    rows_per_batch = max(updates_df.count(), 1) / num_batches
    tasks_per_batch = min(
        math.ceil(rows_per_batch / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    updates_df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_batch / tasks_per_batch)
    ).parquet(staging_dir)
    num_files = len(
        spark.read.schema(updates_df.schema).parquet(staging_dir).inputFiles()
    )
    return read_feed(
        spark, staging_dir, files_per_batch=math.ceil(num_files / num_batches)
    )


def replay_runs(
    landing: Landing, staging_dir: str, max_runs: int, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Land the runs in order in a new ``staging_dir``, yielding the response stream after each batch of runs.

    Each batch has at most ``max_runs`` complete runs, and there are roughly ``num_batches`` batches or more. All are
    staged in a single pass over the responses, and each is then renamed into the landing directory.
    """
    spark = landing.runs.sparkSession
    folder = Folder(landing.runs.sparkSession, staging_dir)
    ranked_runs_df = with_rank(landing.runs.select("run_id"), ["run_id"], size="n_runs")
    batch_id_col = ceil(
        col("rank") / least(ceil(col("n_runs") / num_batches), lit(max_runs))
    )
    run_batches_df = broadcast_if_small(
        ranked_runs_df.select("run_id", batch_id_col.alias("delivery"))
    )
    responses_df = union_responses(landing.raw_pages, landing.raw_api).join(
        run_batches_df, "run_id"
    )
    responses_df.write.partitionBy("delivery").parquet(f"{staging_dir}/waiting")
    for batch_id in sorted(
        int(name.partition("=")[2]) for name in folder.names("waiting") if "=" in name
    ):
        folder.move(f"waiting/delivery={batch_id}", f"landed/{batch_id}")
        yield read_responses(spark, f"{staging_dir}/landed/*")
