"""Streaming sources: files, sockets and replays of static tables."""

import math
import time
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from footfall.filesystem import FileSystem
from footfall.session import get_parallelism
from footfall.sources import schemas
from footfall.sources.sinks import CSV_READ_OPTIONS
from footfall.workspace import new_scratch_path

_MIN_REPLAY_FILE_ROWS = 20_000


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet, JSON Lines or CSV (with header) files from a folder, oldest first."""
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, **CSV_READ_OPTIONS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def arrival_stream(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream arrivals that already have sequence numbers from a folder of files."""
    return file_stream(spark, path, schemas.ARRIVALS, file_format, files_per_batch)


def is_socket(source: str) -> bool:
    return urlsplit(source).scheme == "socket"


def line_stream(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream unnumbered `received_at, user_id` lines from a folder or from `socket://HOST:PORT`.

    Lines with the same `delivery` are read in order by a single task, and `delivery` values sort in
    arrival order. A socket source is not replayable, so lines in flight during a crash are lost.
    """
    if not is_socket(source):
        return to_line_stream(
            file_stream(spark, source, schemas.LINES, file_format, files_per_batch)
        )
    address = urlsplit(source)
    reader = spark.readStream.format("socket").options(
        includeTimestamp=True, numPartitions=1
    )
    lines = reader.load(host=address.hostname, port=address.port)
    return lines.selectExpr(
        "0 AS delivery", "timestamp AS received_at", "value AS user_id"
    )


def to_line_stream(stream: DataFrame) -> DataFrame:
    """Convert a file stream to the `line_stream` schema, with one `delivery` per file split."""
    sort_fields = "file_modification_time", "file_path", "file_block_start"
    delivery = struct(*(col("_metadata")[name].alias(name) for name in sort_fields))
    return stream.select(delivery.alias("delivery"), *schemas.LINES.names)


def replay(
    table: DataFrame, order: Sequence[str] = (), n_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream of about `n_batches` micro-batches, sorted by `order` if given."""
    spark = table.sparkSession
    max_files_per_batch = math.ceil(table.count() / n_batches / _MIN_REPLAY_FILE_ROWS)
    files_per_batch = max(1, min(max_files_per_batch, get_parallelism(spark)))
    n_files = n_batches * files_per_batch
    if order:
        partitioned = table.repartitionByRange(n_files, *order).sortWithinPartitions(
            *order
        )
    else:
        partitioned = table.repartition(n_files)
    folder = new_scratch_path(spark, "replay")
    partitioned.write.parquet(folder)

    # The file source orders files by modification time, but write tasks finish in any order,
    # so reset the modification times to match the partition order.
    fs = FileSystem(spark, folder)
    part_files = [name for name in fs.names(folder) if name.startswith("part-")]
    first_mtime = int(time.time()) - len(part_files)
    for mtime, name in enumerate(
        sorted(part_files, key=lambda n: int(n.split("-")[1])), first_mtime
    ):
        fs.set_modified(f"{folder}/{name}", 1000 * mtime)
    return file_stream(spark, folder, table.schema, files_per_batch=files_per_batch)
