"""SparkSession setup and the default configuration that the jobs are tuned for."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 6

QUERY_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Cap the Arrow batches sent to Python workers, since rows can be as large as whole documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Iterative and streaming jobs build and compile many plans; these two settings cut that cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("footfall")
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply default settings without overriding any that are already set on the session.

    The defaults are `QUERY_SETTINGS`, plus one shuffle partition per core in local mode, or the
    RocksDB state store on a cluster so that streaming state does not have to fit in memory.
    """
    defaults = dict(QUERY_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    else:
        defaults["spark.sql.streaming.stateStore.providerClass"] = (
            ROCKSDB_STATE_STORE_PROVIDER
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", shuffle_partitions
    )
    return max(int(initial_partitions), spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession,
    steps: Sequence[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_STEPS,
) -> list[Result]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
