"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampType()


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REVIEWS = _schema(
    review_id=_LONG, user_id=_TEXT, business_id=_TEXT, stars=_DOUBLE, reviewed_at=_TIME
)
BUSINESSES = _schema(
    line_no=_LONG,
    business_id=_TEXT,
    business_name=_TEXT,
    city=_TEXT,
    stars=_DOUBLE,
    review_count=_LONG,
)
VISITS = _schema(user_id=_TEXT, business_id=_TEXT)
RATINGS = _schema(line_no=_LONG, user_id=_TEXT, business_id=_TEXT, stars=_DOUBLE)
BUNDLES = _schema(bundle_id=_LONG, business_ids=ArrayType(_TEXT))
ARRIVALS = _schema(seq=_LONG, received_at=_TIME, sent_at=_TIME, user_id=_TEXT)
LINES = _schema(received_at=_TIME, user_id=_TEXT)
RAW_LINES = _schema(line_no=_LONG, raw_line=_TEXT)

# Top-level fields of a record in each JSON Lines export.
REVIEW_JSON = _schema(
    review_id=_LONG,
    user_id=_TEXT,
    business_id=_TEXT,
    stars=_DOUBLE,
    date=_TIME,
    text=_TEXT,
)
BUSINESS_JSON = _schema(
    business_id=_TEXT, name=_TEXT, city=_TEXT, stars=_DOUBLE, review_count=_LONG
)

TABLES = {
    "reviews": REVIEWS,
    "review_lines": RAW_LINES,
    "businesses": BUSINESSES,
    "business_lines": RAW_LINES,
    "visits": VISITS,
    "ratings": RATINGS,
    "test_pairs": RATINGS,
    "rating_lines": RAW_LINES,
    "bundles": BUNDLES,
    "arrivals": ARRIVALS,
}
