"""Writers for CSV, JSON Lines and text output.

Every sink writes a directory of part files from the executors. Sort order is preserved when the
part files are read in name order. Sinks never overwrite: they fail if the path already exists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Options for a lossless CSV round trip. Null is an empty field and the empty string is "".
CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "header": "true"}
# Set `nullValue` to a sentinel; otherwise Spark would also read "" as null.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0null\0"}


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV files, each with a header."""
    df.write.options(**{**CSV_WRITE_OPTIONS, **options}).csv(path)


def write_json(df: DataFrame, path: str, folder_by: Sequence[str] = ()) -> None:
    """Write JSON Lines, optionally partitioned by the `folder_by` columns."""
    writer = df.write.partitionBy(list(folder_by))
    writer.options(ignoreNullFields="false", timeZone="UTC").json(path)


def write_text(
    df: DataFrame, path: str, line_expr: Column, order_by: Sequence[Column | str]
) -> None:
    """Write `line_expr` as one line of text per row, sorted by `order_by`."""
    df.orderBy(*order_by).select(line_expr).write.text(path)
