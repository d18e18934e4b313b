"""Versioned tables with one directory per version: `v=0000000000`, `v=0000000001`, ...

Each version is written to a hidden staging directory and then renamed, so commits are atomic.
Writing an existing version is a no-op, so using the batch id as the version makes streaming writes
idempotent when a batch is retried after a crash. Files are never overwritten or deleted. A table
supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from footfall.filesystem import FileSystem
from footfall.operators.joins import lookup_join, union_all
from footfall.operators.ranking import latest
from footfall.session import get_parallelism
from footfall.sources import sinks

_PREFIX = "v="


class VersionedTable:
    """A versioned Parquet table with per-version scalar metadata (`notes`), such as counters."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._files = FileSystem(spark, path)

    def latest_version(self, below: float = math.inf) -> int:
        """Return the highest version less than `below`, or -1 if there is none."""
        names = [
            name for name in self._files.names(self.path) if name.startswith(_PREFIX)
        ]
        versions = (int(name.removeprefix(_PREFIX)) for name in names)
        return max((version for version in versions if version < below), default=-1)

    def write(
        self, df: DataFrame, version: int, metadata: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit `df` and `metadata` as `version`, unless that version exists."""
        if self._files.exists(self._folder(version)):
            return
        staging_dir = f"{self.path}/_draft-{uuid.uuid4().hex}"
        self._save(df.to(self.schema), staging_dir)
        if metadata is not None:
            self._files.write_text(f"{staging_dir}/_notes.json", json.dumps(metadata))
        self._files.rename(staging_dir, self._folder(version))

    def write_once(self, df: DataFrame, change_id: str) -> None:
        """Commit `df` as the next version, unless `change_id` has already been applied."""
        version = self.latest_version()
        applied_ids = self.notes(version).get("applied", [])
        if change_id not in applied_ids:
            self.write(df, version + 1, {"applied": [*applied_ids, change_id]})

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, by default the latest. Version -1 returns an empty DataFrame."""
        version = self.latest_version() if version is None else version
        return self._load(self._folder(version)) if version >= 0 else self._no_rows()

    def read_all(self) -> DataFrame:
        """Read the union of all versions, for a table used as an append-only log."""
        return self._load(self.path) if self.latest_version() >= 0 else self._no_rows()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads versions as they are committed."""
        df = self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/{_PREFIX}*"
        )
        return df.select(*self.schema.names)

    def notes(self, version: int) -> dict[str, Any]:
        path = f"{self._folder(version)}/_notes.json"
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:010d}"

    def _no_rows(self) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_cols).filter(lit(False))

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _load(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )


class CsvLog(VersionedTable):
    """A versioned log stored as CSV files with a header and second-precision UTC timestamps."""

    _TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.orderBy(self.schema.names[0])
        sinks.write_csv(sorted_df, path, timestampFormat=self._TIME_FORMAT)

    def stream(self) -> DataFrame:
        return self._parse(self.spark.readStream, f"{self.path}/{_PREFIX}*")

    def _load(self, path: str) -> DataFrame:
        return self._parse(self.spark.read, path)

    def _parse(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        reader = reader.schema(self.schema).options(**sinks.CSV_READ_OPTIONS)
        df = reader.csv(
            path, header=True, multiLine=True, timestampFormat=self._TIME_FORMAT
        )
        return df.select(*self.schema.names)


class PartitionedTable(VersionedTable):
    """A versioned table in which each version is partitioned by the `part` column."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.hint("rebalance", "part").write.partitionBy("part").parquet(path)


class UpsertTable:
    """A keyed table in which each version stores only the changed rows.

    Rows are hash-partitioned on the first key column, so key lookups benefit from partition
    pruning. Compaction is tiered: every `compact_every` versions are merged into one run, every
    `compact_every` such runs into a longer run, and so on. A read therefore scans few runs, and a
    row is rewritten only once per tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, part int"
        self._key = list(key)
        self._compact_every = compact_every
        self._n_parts = self._runs(1).notes(0).get("n_parts", get_parallelism(spark))
        self._part = (
            pmod(xxhash64(key[0]), lit(self._n_parts)).cast("int").alias("part")
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert the rows of `df`, which must have unique keys. Versions must be consecutive."""
        length = 1
        while (
            version > 0
            and version % (merged_length := length * self._compact_every) == 0
        ):
            source_runs = [
                (length, last_version)
                for last_version in range(
                    version - 1, version - merged_length - 1, -length
                )
            ]
            merged_df = latest(self._read(source_runs), self._key, "_version")
            self._runs(merged_length).write(merged_df, version - 1)
            length = merged_length
        self._runs(1).write(
            df.select("*", self._part), version, {"n_parts": self._n_parts}
        )

    def changes(self, version: int) -> DataFrame:
        return self._runs(1).read(version).drop("part")

    def read(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, by default the latest.

        If `among` is given, return only the rows that match its keys. It must contain either the
        first key column or all key columns.
        """
        version = self._runs(1).latest_version() if version is None else version
        runs = [(1, version)]
        n_remaining = version
        length = 1
        while n_remaining > 0:
            if n_remaining % (length * self._compact_every):
                runs.append((length, n_remaining - 1))
                n_remaining -= length
            else:
                length *= self._compact_every
        df = self._read(runs)
        if among is not None and version >= 0:
            partition_ids = [
                row.part for row in among.select(self._part).distinct().collect()
            ]
            df = df.filter(col("part").isin(partition_ids))
            df = lookup_join(df, among.distinct(), among.columns, "left_semi")
        return latest(df, self._key, "_version").drop("part", "_version")

    def _read(self, runs: list[tuple[int, int]]) -> DataFrame:
        """Read the union of `runs`, each given as a `(length, last_version)` pair."""
        return union_all(
            self._runs(length)
            .read(last_version)
            .withColumn("_version", lit(last_version))
            for length, last_version in runs
        )

    def _runs(self, length: int) -> VersionedTable:
        return PartitionedTable(self._spark, f"{self._path}/of-{length}", self._schema)
