"""Ingestion of raw exports into versioned tables (see `sources.versioned`).

Every job is idempotent and safe to rerun after an interruption: an export is identified by a
content fingerprint and applied at most once. Rejected lines are quarantined with a reason.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from footfall.operators import dictionaries, merging, parsing
from footfall.operators.cleaning import (
    USER_BUSINESS_KEY,
    get_latest_listings,
    get_latest_ratings,
)
from footfall.operators.ranking import add_row_number
from footfall.sources import files, schemas
from footfall.sources.versioned import VersionedTable
from footfall.workspace import materialize

Parser = Callable[[DataFrame], DataFrame]

_REVIEW = (
    "review_id long, user_id string, business_id string, stars double, "
    "reviewed_at timestamp, review_text string"
)
_LISTING = "business_id string, business_name string, city string, stars double, review_count long"
_RATING = "user_id string, business_id string, stars double"
_STATS = (
    "business_id string, n_reviews long, n_starred long, star_sum double, n_new long"
)
_LISTING_VALUES = ("business_name", "city", "stars", "review_count")

# JSON reviews and businesses are still usable without valid stars; ratings are not.
_JSON_FAULTS = ("blank", "malformed", "missing_id")
_FAULTS: dict[Parser, tuple[str, ...]] = {
    parsing.parse_reviews: _JSON_FAULTS,
    parsing.parse_businesses: _JSON_FAULTS,
    parsing.parse_ratings: (*_JSON_FAULTS, "bad_stars"),
}


def export_id(lines: DataFrame, ordered: bool = False) -> str:
    """Fingerprint raw lines, ignoring file boundaries and, unless `ordered`, line order."""
    hashes = lines.select(xxhash64("raw_line").alias("hash"))
    if ordered:
        line_hashes = lines.select("line_no", xxhash64("raw_line").alias("hash"))
        ranked = add_row_number(line_hashes, ["line_no"], "no")
        hashes = ranked.select(xxhash64("no", "hash").alias("hash"))
    n_lines, digest = hashes.agg(
        count("*"), F.sum(col("hash").cast("decimal(38, 0)"))
    ).first()
    return f"{n_lines}-{int(digest or 0) % 2**64:016x}"


def get_quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of rejected lines from all exports. Read it with `read_all`."""
    return VersionedTable(
        spark, path, "export_id string, raw_line string, reason string"
    )


def load_reviews(
    spark: SparkSession, export_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append a JSON export of reviews to a typed table."""
    lines = files.read_lines(spark, export_path)
    table = VersionedTable(spark, table_path, _REVIEW)
    return _append(lines, parsing.parse_reviews, table, quarantine_path)


def load_ratings(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    quarantine_path: str,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Append CSV ratings to a typed table, accepting any line endings and repeated headers."""
    lines = files.read_lines(spark, export_path)
    table = VersionedTable(spark, table_path, _RATING)
    lines = parsing.normalize_rating_headers(lines, headers)
    return _append(lines, parsing.parse_ratings, table, quarantine_path)


def load_visits(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    headers: Sequence[str] = files.DEFAULT_HEADERS,
    multi_line: bool = False,
) -> DataFrame:
    """Append CSV files of visits to the typed table `visits`, skipping rows that match `headers`.

    Rows with a missing id are written to the sibling table `rejected`.
    """
    rows = materialize(files.read_visit_rows(spark, export_path, multi_line))
    rows = rows.filter(~files.is_header(headers, *map(col, USER_BUSINESS_KEY)))
    fingerprint = export_id(
        rows.select(to_json(struct(*USER_BUSINESS_KEY)).alias("raw_line"))
    )
    is_complete = isnotnull("user_id") & isnotnull("business_id")
    for name, condition in ("rejected", ~is_complete), ("visits", is_complete):
        table = VersionedTable(spark, f"{output_path}/{name}", schemas.VISITS.toDDL())
        table.write_once(rows.filter(condition), fingerprint)
    return table.read_all()


def load_businesses(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append JSON listings, given as `line_no, raw_line`, to a typed table."""
    table = VersionedTable(lines.sparkSession, table_path, f"line_no long, {_LISTING}")
    return _append(lines, parsing.parse_businesses, table, quarantine_path)


class Catalog:
    """A persisted catalog with one current row per business."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, f"{_LISTING}, outcome string")

    def create(self, businesses: DataFrame) -> None:
        """Initialize the catalog with each business's latest listing, unless it already exists."""
        listings = get_latest_listings(businesses, *_LISTING_VALUES)
        self.table.write(listings.withColumn("outcome", lit("inserted")), 0)

    def merge(self, lines: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert JSON listings, given as `line_no, raw_line`; return the catalog with outcomes."""
        fingerprint = export_id(lines, ordered=True)
        accepted = _parse_and_quarantine(
            lines, parsing.parse_businesses, fingerprint, quarantine_path
        )
        updates = get_latest_listings(accepted, *_LISTING_VALUES)
        self.table.write_once(
            merging.upsert(self.table.read(), updates, ["business_id"]), fingerprint
        )
        return self.table.read()


class Ratings:
    """A persisted table with the latest rating for each user and business."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_RATING}, previous_stars double, outcome string"
        self.table = VersionedTable(spark, path, schema)

    def create(self, ratings: DataFrame) -> None:
        """Initialize the table with the latest ratings, unless it already exists."""
        self.table.write(self._with(ratings), 0)

    def merge(self, lines: DataFrame, quarantine_path: str) -> DataFrame:
        """Upsert CSV lines, given as `line_no, raw_line`; return the table with outcomes."""
        fingerprint = export_id(lines, ordered=True)
        accepted = _parse_and_quarantine(
            lines, parsing.parse_ratings, fingerprint, quarantine_path
        )
        self.table.write_once(self._with(accepted), fingerprint)
        return self.table.read()

    def _with(self, ratings: DataFrame) -> DataFrame:
        return merging.upsert(
            self.table.read(), get_latest_ratings(ratings), USER_BUSINESS_KEY, ["stars"]
        )


class BusinessStats:
    """Persisted review counts and star sums per business, updated incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _STATS)

    def create(self, reviews: DataFrame) -> None:
        """Initialize the table by aggregating the existing reviews, unless it already exists."""
        self.table.write(
            merging.compute_business_stats(reviews).withColumn("n_new", lit(0)), 0
        )

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge a JSON export, given as `raw_line`; return the counts and `mean_stars`."""
        reviews = parsing.extract_fields(lines, "business_id string, stars double")
        self.table.write_once(
            merging.update_business_stats(self.table.read(), reviews), export_id(lines)
        )
        mean_stars = try_divide("star_sum", "n_starred").alias("mean_stars")
        return self.table.read().select("business_id", "n_reviews", "n_new", mean_stars)


def merge_catalog(
    spark: SparkSession, export_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert JSON files of listings into a persisted catalog. Later lines take precedence."""
    lines = files.read_numbered_lines(spark, export_path)
    return Catalog(spark, table_path).merge(lines, quarantine_path)


def merge_ratings(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    quarantine_path: str,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Upsert CSV files of ratings into a persisted table. Later lines take precedence."""
    lines = parsing.normalize_rating_headers(
        files.read_numbered_lines(spark, export_path), headers
    )
    return Ratings(spark, table_path).merge(lines, quarantine_path)


def merge_review_stats(
    spark: SparkSession, export_path: str, table_path: str
) -> DataFrame:
    """Merge JSON files of reviews into the persisted counts and means per business."""
    return BusinessStats(spark, table_path).merge(files.read_lines(spark, export_path))


def export_matrix(
    ratings: DataFrame, test_pairs: DataFrame, output_path: str
) -> DataFrame:
    """Write the Parquet tables `cells`, `user_ids` and `business_ids`; return the cells.

    The id dictionaries also cover the test pairs, so an externally trained model can score them.
    """
    dictionary = dictionaries.build_dictionary(ratings, test_pairs)
    for kind in dictionaries.KINDS:
        dictionaries.entries(dictionary, kind).write.parquet(
            f"{output_path}/{kind}_ids"
        )
    cells = dictionaries.encode(get_latest_ratings(ratings), dictionary)
    cells = cells.select("user_idx", "business_idx", "stars")
    cells.write.parquet(f"{output_path}/cells")
    return ratings.sparkSession.read.schema(cells.schema).parquet(
        f"{output_path}/cells"
    )


def _append(
    lines: DataFrame, parse: Parser, table: VersionedTable, quarantine_path: str
) -> DataFrame:
    fingerprint = export_id(lines)
    table.write_once(
        _parse_and_quarantine(lines, parse, fingerprint, quarantine_path), fingerprint
    )
    return table.read_all()


def _parse_and_quarantine(
    lines: DataFrame, parse: Parser, fingerprint: str, quarantine_path: str
) -> DataFrame:
    """Parse the lines once, quarantine the invalid ones, and return the valid records."""
    parsed = parse(lines)
    is_invalid = col("status").isin(*_FAULTS[parse])
    parsed = materialize(
        parsed.withColumn("raw_line", when(is_invalid, col("raw_line")))
    )
    quarantine_columns = {"export_id": lit(fingerprint), "reason": col("status")}
    rejected = parsed.filter(is_invalid).withColumns(quarantine_columns)
    get_quarantine_table(lines.sparkSession, quarantine_path).write_once(
        rejected, fingerprint
    )
    return parsed.filter(~is_invalid & (col("status") != "header"))
