"""Dictionary encoding of string ids as integers, for jobs that shuffle them repeatedly.

The encoding is order-preserving, so comparisons and tie-breaks give the same results on codes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType

from footfall.operators.cleaning import USER_BUSINESS_KEY, drop_nulls
from footfall.session import run_concurrently
from footfall.workspace import materialize


class Codes:
    """Lookup `table` from each `id` in a column to a `code`. Non-string columns are not encoded."""

    def __init__(self, rows: DataFrame, column: str):
        self.table = None
        if isinstance(rows.schema[column].dataType, StringType):
            ids_df = drop_nulls(rows, column).select(col(column).alias("id")).distinct()
            mapping_df = ids_df.orderBy("id").withColumn(
                "code", monotonically_increasing_id()
            )
            self.table = materialize(mapping_df)

    @classmethod
    def of_columns(cls, rows: DataFrame, *columns: str) -> list["Codes"]:
        return run_concurrently(
            rows.sparkSession, [partial(cls, rows, name) for name in columns]
        )

    @staticmethod
    def encode_source(rows: DataFrame, **encoders: "Codes") -> DataFrame:
        """Like `encode`, but only for the rows that each column's encoder was built from.

        These rows contain no unknown ids, so unless two known ids have a hash collision, the join
        can shuffle hashes instead of the much longer ids.
        """
        collision_checks = run_concurrently(
            rows.sparkSession, [encoder._hashes_differ for encoder in encoders.values()]
        )
        hashed_columns = [
            column
            for column, is_collision_free in zip(encoders, collision_checks)
            if is_collision_free
        ]
        rows = drop_nulls(rows, *hashed_columns).withColumns(
            {name: _hash(name) for name in hashed_columns}
        )
        for column, encoder in encoders.items():
            rows = encoder._replace(
                rows,
                (column,),
                _hash("id") if column in hashed_columns else "id",
                "code",
            )
        return rows

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in `columns` with codes. Rows with a null or unknown id are dropped."""
        return self._replace(rows, columns, "id", "code")

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        return self._replace(rows, columns, "code", "id")

    def decode_lists(self, rows: DataFrame, column: str) -> DataFrame:
        """Decode an array column. Rows must be distinct and arrays must be non-empty."""
        exploded_df = rows.select("*", posexplode(column).alias("_at", "_entry"))
        ordered_ids = sort_array(collect_list(struct("_at", "_entry")))["_entry"]
        decoded_df = (
            self.decode(exploded_df, "_entry")
            .groupBy(*rows.columns)
            .agg(ordered_ids.alias("_ids"))
        )
        return decoded_df.withColumn(column, col("_ids")).select(*rows.columns)

    def _hashes_differ(self) -> bool:
        if self.table is None:
            return False
        return self.table.groupBy(_hash("id")).count().filter("count > 1").isEmpty()

    def _replace(
        self, rows: DataFrame, columns: tuple[str, ...], old: Column | str, new: str
    ) -> DataFrame:
        if self.table is None:
            return rows
        for column in columns:
            joined_df = rows.join(
                self.table.select(old, new).toDF(column, "_new"), column
            )
            rows = joined_df.withColumn(column, col("_new")).select(*rows.columns)
        return rows


class PairCodes:
    """Dictionary encoders for the user and business ids of a DataFrame."""

    def __init__(self, rows: DataFrame):
        self.users, self.businesses = Codes.of_columns(rows, *USER_BUSINESS_KEY)

    def encode_source(self, rows: DataFrame) -> DataFrame:
        return Codes.encode_source(
            rows, user_id=self.users, business_id=self.businesses
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        return self.businesses.encode(self.users.encode(rows, "user_id"), "business_id")

    def decode(self, rows: DataFrame) -> DataFrame:
        return self.businesses.decode(self.users.decode(rows, "user_id"), "business_id")


def _hash(column: str) -> Column:
    return xxhash64(column)
