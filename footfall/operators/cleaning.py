"""Input filtering and deduplication. Ids are never trimmed, case-folded or normalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from footfall.operators.ranking import latest

USER_BUSINESS_KEY = ["user_id", "business_id"]


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this supports predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_valid_visits(visits: DataFrame) -> DataFrame:
    """Drop visits with a null user or business id, and header rows from the source files."""
    is_header = (col("user_id") == "user_id") & (col("business_id") == "business_id")
    return drop_nulls(visits, *USER_BUSINESS_KEY).filter(~is_header)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Drop ratings with a null id or null stars. Repeat ratings are not deduplicated."""
    return drop_nulls(ratings, *USER_BUSINESS_KEY, "stars")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and business."""
    return latest(
        valid_ratings(ratings).select("line_no", *USER_BUSINESS_KEY, "stars"),
        USER_BUSINESS_KEY,
    ).drop("line_no")


def get_latest_listings(businesses: DataFrame, *columns: str) -> DataFrame:
    """Return `business_id` and `columns` from each business's latest listing, keeping nulls."""
    listings = drop_nulls(businesses, "business_id").select(
        "line_no", "business_id", *columns
    )
    return latest(listings, ["business_id"]).drop("line_no")


def filter_valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Drop arrivals with a null or empty `user_id`."""
    return arrivals.filter(col("user_id") != "")


def is_heartbeat() -> Column:
    """Check whether an arrival row is a heartbeat: a timestamp-only row from an idle receiver."""
    return isnull("seq") & isnull("user_id")


def filter_arrivals_and_heartbeats(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter((col("user_id") != "") | is_heartbeat())
