"""SparkSession setup for the CLI and concurrent job submission. The library itself works with any session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default batch size of 4096 rows needs over 1 GB per task when each row holds a 300 KB page.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The store is partitioned by month. Listing a few hundred directories on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Clean up checkpoints that no DataFrame references, so long-running streams don't fill the disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A collection job generates more classes than the default codegen cache holds, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("revtide").config(
        map=DEFAULT_SPARK_CONF | (extra_conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool so that small stages don't leave the cluster idle.

    Wait for all steps to finish, then return their results in submission order or raise the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
