"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.schemas import TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. `schema` is either an input table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        TABLES[schema] if schema in TABLES else StructType.fromDDL(schema)
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to `output_dir` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def rows_of(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as nested tuples, sorted in an order that ignores floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_to_hashable, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order (floats to 1e-9), and column names too if `expected` is Arrow."""
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data"))


def shuffled_bytes(spark: SparkSession, existing_files: set[Path]) -> int:
    """Sum the sizes of shuffle files not in `existing_files`. Spark may delete one at any time."""
    total = 0
    for file in list_shuffle_files(spark) - existing_files:
        with suppress(FileNotFoundError):
            total += file.stat().st_size
    return total


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files under `output_dir`, ordered by file path."""
    part_files = sorted(Path(output_dir).rglob("part-*"))
    return [
        line for file in part_files for line in file.read_text("utf-8").split("\n")[:-1]
    ]


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
