"""Read and export input tables.

A data directory holds one `NAME.parquet` file or directory for each table in `schemas.TABLES`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.joins import repartition_for_compute
from footfall.session import apply_defaults
from footfall.sources import schemas, sinks
from footfall.workspace import new_scratch_path

# Multi-line CSV is not splittable, so cap the number of rows per exported file.
EXPORT_FILE_ROWS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive text processing.

    A single-file table is repartitioned because the file may not be splittable.
    """
    df = read_table(spark, data_dir, name)
    return repartition_for_compute(df) if len(df.inputFiles()) == 1 else df


def export_csv(
    spark: SparkSession, data_dir: str, name: str, header: Sequence[str] = ()
) -> str:
    """Export a table as CSV with a header for file-based jobs, and return the output directory."""
    path = new_scratch_path(spark, name)
    df = read_repartitioned(spark, data_dir, name)
    renamed_df = df.toDF(*(header or df.columns))
    sinks.write_csv(renamed_df, path, maxRecordsPerFile=str(EXPORT_FILE_ROWS))
    return path


def export_json(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export a table as JSON Lines and return the output directory."""
    path = new_scratch_path(spark, name)
    sinks.write_json(read_repartitioned(spark, data_dir, name), path)
    return path


def export_lines(spark: SparkSession, data_dir: str, name: str) -> str:
    """Export `raw_line` as text, with nulls as empty lines, and return the output directory."""
    path = new_scratch_path(spark, name)
    read_repartitioned(spark, data_dir, name).select("raw_line").write.text(path)
    return path
