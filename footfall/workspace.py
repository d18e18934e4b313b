"""Intermediate tables, stored on the cluster's shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from footfall.filesystem import FileSystem, TemporaryFolder
from footfall.session import is_local

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = tempfile.mkdtemp(prefix="footfall-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path whose contents last until the scratch scope or application ends."""
    return _new_scratch_folder(spark, prefix).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop a block's intermediate tables on exit, as required in long-running streams and loops.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    """
    outer_folder = _scoped_folder.get()
    folder = _create_temp_folder(spark)

    def materialize_in_outer_scope(rows: DataFrame) -> DataFrame:
        with _use_scoped_folder(outer_folder):
            return materialize(rows)

    try:
        with _use_scoped_folder(folder):
            yield materialize_in_outer_scope
    finally:
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as the query finishes.

    By default they remain until the driver runs garbage collection, so they accumulate in long jobs.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize(
    rows: DataFrame, into: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a Parquet table in the shared folder and read it back.

    This truncates the lineage and lets later plans prune columns and see the table's true size.
    Dictionary encoding is disabled because it would understate that size when Spark decides what to
    broadcast. The result belongs to the session `into`, if given. `options` are passed to the
    Parquet writer.
    """
    spark = into or rows.sparkSession
    folder = _new_scratch_folder(spark, "table")
    writer = rows.write.option("parquet.enable.dictionary", "false").options(**options)
    writer.parquet(folder.location)
    table = spark.read.schema(rows.schema).parquet(folder.location)
    _materialized_folders[table] = folder
    return table


def materialize_bucketed(rows: DataFrame, bucket_col: str, n_buckets: int) -> DataFrame:
    """Materialize `rows` bucketed by `bucket_col`, so grouping or joining on it needs no shuffle."""
    spark = rows.sparkSession
    table_name = f"footfall_{uuid.uuid4().hex}"
    folder = _new_scratch_folder(spark, "buckets")
    rows.write.bucketBy(n_buckets, bucket_col).saveAsTable(
        table_name, "parquet", path=folder.location
    )
    table = spark.table(table_name)
    # The plan already holds the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    _materialized_folders[table] = folder
    return table


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and drop the intermediate tables it created."""
    with scratch_scope(spark) as materialize_in_outer_scope:
        return materialize_in_outer_scope(step())


def release(*tables: DataFrame) -> None:
    """Delete the files of materialized tables. The tables must not be read afterwards."""
    for table in tables:
        _materialized_folders.pop(table).remove()


@contextmanager
def _use_scoped_folder(folder: TemporaryFolder | None) -> Iterator[None]:
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


def _new_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    parent = _scoped_folder.get() or _get_application_folder(spark)
    return parent.child(f"{prefix}-{uuid.uuid4().hex}")


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    cache_key = (spark.sparkContext.applicationId, get_shared_root(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = _create_temp_folder(spark)
    return _application_folders[cache_key]


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    root = get_shared_root(spark).rstrip("/")
    return FileSystem(spark, root).make_temporary(f"{root}/footfall-{uuid.uuid4().hex}")
