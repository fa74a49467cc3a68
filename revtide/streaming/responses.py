"""Merge collector runs into the store as their responses arrive.

Pages and API responses share one landing directory, distinguished by ``origin``, so that a run's fallback logic sees
both. Runs must land completely and in ``run_id`` order before the stream starts. A micro-batch then reads all new
files and never splits a run, however many files it has. Each commit merges a bounded number of the batch's runs.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from revtide.jobs.collector import CollectOptions, merge_runs
from revtide.operators.batches import Landing
from revtide.schemas import API, PAGES
from revtide.sources.tables import RevenueStore
from revtide.streaming.running import read_parquet_stream, run_stream

RESPONSES_SCHEMA = (
    "run_id bigint, origin string, page_id bigint, url string, status int, content binary, "
    "response_id bigint, code string, body string"
)


class UnknownRunError(LookupError):
    """Raised when responses arrive for a run that is missing from ``collector_runs``."""


def union_responses(raw_pages: DataFrame, raw_api: DataFrame) -> DataFrame:
    pages_df = raw_pages.withColumn("origin", lit(PAGES))
    api_df = raw_api.withColumn("origin", lit(API))
    return pages_df.unionByName(api_df, allowMissingColumns=True)


def write_responses(raw_pages: DataFrame, raw_api: DataFrame, path: str) -> None:
    """Append the pages and API responses of complete runs to the landing directory."""
    union_responses(raw_pages, raw_api).write.mode("append").parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_stream(spark, path, RESPONSES_SCHEMA)


def follow_runs(
    responses_df: DataFrame,
    landing: Landing,
    store: RevenueStore,
    checkpoint_dir: str,
    options: CollectOptions = CollectOptions(),
    abandoned_runs: Collection[int] = (),
) -> StreamingQuery:
    """Merge all available runs exactly as the batch collector would, then stop.

    ``landing`` supplies the runs, the watchlist and the site; pages and API responses come from ``responses_df``.
    Responses from an unknown run fail the micro-batch, so that it is retried once the run is listed instead of being
    skipped. Pass the IDs of runs that will never be listed in ``abandoned_runs``.
    """

    def process_batch(batch_df: DataFrame) -> None:
        known_runs_df = landing.runs.select("run_id", lit(True).alias("listed"))
        batch_runs_df = (
            batch_df.select("run_id").distinct().join(known_runs_df, "run_id", "left")
        )
        is_unknown = col("listed").isNull() & ~col("run_id").isin(list(abandoned_runs))
        max_run_id, unknown_run_id = batch_runs_df.agg(
            F.max("run_id"), F.min(when(is_unknown, col("run_id")))
        ).first()
        if unknown_run_id is not None:
            raise UnknownRunError(
                f"Run {unknown_run_id} has landed but isn't in collector_runs. List it or abandon it."
            )
        raw_pages, raw_api = (
            batch_df.filter(col("origin") == origin).drop("origin")
            for origin in (PAGES, API)
        )
        batch_landing = replace(landing, raw_pages=raw_pages, raw_api=raw_api)
        merge_runs(store, batch_landing.of_runs(col("run_id") <= max_run_id), options)

    return run_stream(responses_df, process_batch, checkpoint_dir)
