"""Readers for JSON Lines and CSV input. A path may be a file, a directory or a glob."""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    row_number,
    shiftleft,
    struct,
    trim,
)

from footfall.operators.cleaning import USER_BUSINESS_KEY, drop_nulls
from footfall.operators.joins import SideTable
from footfall.operators.parsing import extract_fields
from footfall.sources import schemas
from footfall.sources.sinks import CSV_READ_OPTIONS

# Header lines to drop wherever they appear in a file, matched on their first two fields.
DEFAULT_HEADERS = ("user_id,business_id",)
# Sentinel value in `headers`: treat each file's first line as a header, whatever it contains.
FIRST_LINE_HEADER = "first-line"
ANY_HEADERS = (FIRST_LINE_HEADER, *DEFAULT_HEADERS)

_ROW_BITS = 33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a `raw_line` column, splitting on line feeds only."""
    return spark.read.schema("raw_line string").text(path, lineSep="\n")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding a `line_no` that increases in file order."""
    return _with_file_order(read_lines(spark, path), "line_no")


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the top-level fields in `schema`, skipping lines that are not a complete JSON object."""
    parsed_df = extract_fields(read_lines(spark, path), schema)
    return parsed_df.filter("is_object").drop("raw_line", "is_object")


def read_catalog(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read business listings from JSON Lines, adding a `line_no` that increases in file order.

    If `numbered` is true, every listing must provide its own `line_no` instead.
    """
    schema = "business_id string, city string, stars double, review_count long"
    if numbered:
        listings = read_json_lines(spark, path, f"line_no long, {schema}")
        return _require_line_numbers(listings.filter(isnotnull("business_id")))
    listings = extract_fields(read_numbered_lines(spark, path), schema)
    return listings.filter("is_object").drop("raw_line", "is_object")


def read_visit_rows(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """All CSV rows as `user_id,business_id`, by position.

    `multi_line` allows line breaks inside quoted fields, at the price of one task per file.
    """
    reader = spark.read.schema(schemas.VISITS).options(**CSV_READ_OPTIONS)
    return reader.csv(path, multiLine=multi_line)


def read_visits(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    headers: Sequence[str] = DEFAULT_HEADERS,
) -> DataFrame:
    """Read visits with `read_visit_rows`, dropping `headers` and rows with a null id."""
    df = _drop_header_rows(read_visit_rows(spark, path, multi_line), headers)
    return drop_nulls(df, *USER_BUSINESS_KEY).filter(
        ~is_header(headers, *map(col, USER_BUSINESS_KEY))
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    headers: Sequence[str] = DEFAULT_HEADERS,
    numbered: bool = False,
) -> DataFrame:
    """CSV rows of `user_id,business_id[,stars]` without the `headers`, numbered in file order.

    If the files are `numbered`, every row must start with its own `line_no` instead.
    """
    columns = schemas.RATINGS.names if numbered else schemas.RATINGS.names[1:]
    reader = spark.read.schema(", ".join(f"{name} string" for name in columns))
    raw_df = reader.options(**CSV_READ_OPTIONS).csv(path, multiLine=multi_line)
    raw_df = _drop_header_rows(raw_df, headers, None if numbered else "line_no")
    typed_cols = [col(field.name).try_cast(field.dataType) for field in schemas.RATINGS]
    return _require_line_numbers(
        raw_df.filter(~is_header(headers, *map(trim, USER_BUSINESS_KEY))).select(
            *typed_cols
        )
    )


def is_header(headers: Sequence[str], first_col: Column, second_col: Column) -> Column:
    """Return whether the two columns match the first two fields of any line in `headers`."""
    matches = lit(False)
    for header_fields in csv.reader(
        set(headers) - {FIRST_LINE_HEADER}, skipinitialspace=True
    ):
        matches |= first_col.eqNullSafe(header_fields[0]) & second_col.eqNullSafe(
            header_fields[1]
        )
    return matches


def _drop_header_rows(
    scan_df: DataFrame, headers: Sequence[str], order_col: str | None = None
) -> DataFrame:
    """Drop rows equal to their file's first row if `headers` includes `FIRST_LINE_HEADER`.

    If `order_col` is given, also add a column of that name that increases in file order.
    """
    with_path = scan_df.withColumn("_path", col("_metadata.file_path"))
    df = _with_file_order(with_path, order_col) if order_col else with_path
    if FIRST_LINE_HEADER in headers:
        row_struct = struct(*scan_df.columns)
        first_splits = with_path.filter("_metadata.file_block_start = 0")
        first_splits = first_splits.withColumn("_row", monotonically_increasing_id())
        header_rows = SideTable.of(
            first_splits.groupBy("_path").agg(min_by(row_struct, "_row").alias("_line"))
        )
        df = header_rows.attach(
            df.withColumn("_line", row_struct), ["_path", "_line"], "left_anti"
        )
    return df.drop("_path", "_line")


def _require_line_numbers(df: DataFrame) -> DataFrame:
    error_expr = raise_error("the files are read as numbered, but a row has no line_no")
    return df.withColumn("line_no", coalesce("line_no", error_expr))


def _with_file_order(scan_df: DataFrame, order_col: str) -> DataFrame:
    """Add a non-consecutive id that increases by file path, then by position within the file.

    Only the file splits, one per input task, are ranked; the rows themselves are never sorted.
    """
    split_cols = {
        "_file": col("_metadata.file_path"),
        "_start": col("_metadata.file_block_start"),
    }
    with_split = scan_df.withColumns(split_cols)
    splits = with_split.select(*split_cols).distinct()
    split_ranks = splits.withColumn(
        "_rank", row_number().over(Window.orderBy(*split_cols)).cast("long")
    )
    df = with_split.withColumn("_row", monotonically_increasing_id() % 2**_ROW_BITS)
    position = shiftleft("_rank", _ROW_BITS) + col("_row")
    return df.join(split_ranks, list(split_cols)).select(
        *scan_df.columns, position.alias(order_col)
    )
