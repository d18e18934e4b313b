"""Parse a `raw_line` column into typed columns.

The parsers keep every line and assign it a `status`: `ok`, or the first that applies of `blank`,
`header`, `malformed`, `missing_id` and `bad_stars`. Callers decide which statuses to reject.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from footfall.functions.json_fields import (
    is_single_json_object,
    parse_with_sentinel,
    cast_variant_strict,
)
from footfall.operators.joins import union_all
from footfall.sources import schemas

RATINGS_HEADER = "user_id,business_id,stars"
MIN_STARS, MAX_STARS = 1.0, 5.0


def extract_fields(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Add `is_object` and the top-level JSON fields of `raw_line` declared in `schema`.

    A field is null if it is missing or has a different JSON type. All fields are null if the line
    is not exactly one JSON object.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    line, parsed = col("raw_line"), col("_parsed")
    # A generator blocks predicate pushdown, so each line is parsed once despite downstream filters.
    parse_expr = explode_outer(array(parse_with_sentinel(line, schema.names))).alias(
        "_parsed"
    )
    record = explode_outer(
        array(when(is_single_json_object(line, parsed), get(parsed, 0)))
    )
    records = lines.select("*", parse_expr).select(
        *lines.columns, record.alias("_record")
    )
    fields = [
        cast_variant_strict(col("_record")[f.name], f.dataType).alias(f.name)
        for f in schema
    ]
    return records.select(
        *lines.columns, isnotnull("_record").alias("is_object"), *fields
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse the lines of a JSON review export."""
    fields = extract_fields(lines, schemas.REVIEW_JSON)
    reviews = fields.withColumnsRenamed({"date": "reviewed_at", "text": "review_text"})
    return reviews.withColumn("status", _json_status(["user_id", "business_id"])).drop(
        "is_object"
    )


def parse_businesses(lines: DataFrame) -> DataFrame:
    """Parse the lines of a JSON business catalog export."""
    fields = extract_fields(lines, schemas.BUSINESS_JSON)
    listings = fields.withColumnRenamed("name", "business_name")
    return listings.withColumn("status", _json_status(["business_id"])).drop(
        "is_object"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Lines of `user_id,business_id,stars`, unquoted and untrimmed. Further fields are ignored."""
    line = regexp_replace("raw_line", r"\r\z", "")
    user_id, business_id, stars_text = (get(split(line, ",", 4), i) for i in range(3))
    stars = when(
        stars_text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), stars_text.try_cast("double")
    )
    status = (
        when(_is_blank(), "blank")
        .when(line == RATINGS_HEADER, "header")
        .when(stars_text.isNull(), "malformed")
        .when((user_id == "") | (business_id == ""), "missing_id")
        .when(stars.between(MIN_STARS, MAX_STARS), "ok")
        .otherwise("bad_stars")
    )
    return lines.withColumns(
        {
            "user_id": user_id,
            "business_id": business_id,
            "stars": stars,
            "status": status,
        }
    )


def normalize_rating_headers(lines: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Replace lines matching any of `headers` with the header that `parse_ratings` expects."""
    variants = [
        header + suffix
        for header in set(headers) - {RATINGS_HEADER}
        for suffix in ("", "\r")
    ]
    return lines.replace(variants, RATINGS_HEADER, "raw_line") if variants else lines


def count_by_status(parsed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the line count and first `line_no` for each source table and status."""
    statuses = union_all(
        lines.select(lit(name).alias("source_table"), "status", "line_no")
        for name, lines in parsed_tables.items()
    )
    return statuses.groupBy("source_table", "status").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def _is_blank() -> Column:
    return isnull("raw_line") | col("raw_line").isin("", "\r")


def _json_status(id_cols: Sequence[str]) -> Column:
    status = when(_is_blank(), "blank").when(~col("is_object"), "malformed")
    for name in id_cols:
        status = status.when(isnull(name), "missing_id")
    return status.when(col("stars").between(MIN_STARS, MAX_STARS), "ok").otherwise(
        "bad_stars"
    )
