"""Incremental updates of persisted models from new CSV files of ratings.

Like the ingestion jobs, these identify an export by its content fingerprint and are safe to rerun
after an interruption. Each appends the export to a log, then applies all unprocessed log versions
to its result table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, when, zeroifnull

from footfall.jobs.ingest import export_id
from footfall.operators import parsing
from footfall.operators.baskets import BUSINESS_PAIR
from footfall.operators.cleaning import USER_BUSINESS_KEY, valid_ratings
from footfall.operators.factorization import FactorModel, RatingMatrix
from footfall.operators.joins import lookup_join
from footfall.operators.overlap import KEY_COLUMNS, Sets, order_pair_keys, jaccard
from footfall.operators.similarity import compute_pair_similarities
from footfall.sources import files
from footfall.sources.versioned import VersionedTable
from footfall.workspace import materialize


class StoredFactors:
    """A persisted factor model, keyed by the original ids, and the ratings it was trained on."""

    def __init__(self, spark: SparkSession, path: str):
        rating_schema = "user_id string, business_id string, stars double, added long"
        self._ratings = VersionedTable(spark, f"{path}/ratings", rating_schema)
        vector_fields = "old_factors array<double>, factors array<double>"
        schema = f"kind string, id string, n_ratings long, n_new long, {vector_fields}"
        self.table = VersionedTable(spark, f"{path}/factors", schema)

    def create(self, ratings: DataFrame, fingerprint: str | None = None) -> None:
        """Train the initial model on `ratings`, unless it already exists."""
        ratings = valid_ratings(ratings)
        self._ratings.write(
            ratings.withColumn("added", lit(0)), 0, {"applied": [fingerprint]}
        )
        if self.table.latest_version() < 0:
            factors = RatingMatrix(self._ratings.read(0)).factorize().factors
            self.table.write(
                factors.selectExpr("*", "0 AS n_new", "factors AS old_factors"), 0
            )

    def fold_in(self, lines: DataFrame) -> DataFrame:
        """Refit the users who rate a known business in the CSV lines; return all factor vectors."""
        model = FactorModel.of(self.table.read())
        known_businesses = model.vectors("business").select("business_id")
        accepted = lookup_join(
            _parse_valid_ratings(lines), known_businesses, "business_id", "left_semi"
        )
        pending = _append_and_get_pending(
            self._ratings, accepted, export_id(lines), self.table
        )
        if pending is not None:
            _publish_result(
                self.table,
                model.fold_in(self._ratings.read_all(), pending),
                self._ratings,
            )
        return self.table.read().drop("n_ratings")


class SimilarityIndex:
    """A persisted index of each business's raters and the pairs with high Jaccard similarity."""

    def __init__(self, spark: SparkSession, path: str, threshold: float = 0.5):
        rater_schema = "key string, member string, added long"
        self._raters = VersionedTable(spark, f"{path}/raters", rater_schema)
        value_fields = "old_similarity double, new_similarity double, outcome string"
        key_fields = "business_id_1 string, business_id_2 string"
        self.table = VersionedTable(
            spark, f"{path}/pairs", f"{key_fields}, {value_fields}"
        )
        self._threshold = threshold

    def create(self, ratings: DataFrame, fingerprint: str | None = None) -> None:
        """Build the index from `ratings`, with or without stars, unless it already exists."""
        raters = Sets.of(ratings, "business_id", "user_id").rows
        self._raters.write(
            raters.withColumn("added", lit(0)), 0, {"applied": [fingerprint]}
        )
        if self.table.latest_version() < 0:
            pairs = Sets(self._raters.read(0).drop("added")).similar_pairs(
                self._threshold
            )
            rows = order_pair_keys(
                pairs, *BUSINESS_PAIR, lit(0.0), "similarity", lit("added")
            )
            self.table.write(rows.toDF(*self.table.schema.names), 0)

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge CSV lines; return the previously or currently similar pairs with their `outcome`.

        The similarity search is rerun only for businesses that gain a rater.
        """
        raters = Sets.of(_parse_valid_ratings(lines), "business_id", "user_id").rows
        new_raters = raters.join(self._raters.read_all(), raters.columns, "left_anti")
        pending = _append_and_get_pending(
            self._raters, new_raters, export_id(lines), self.table
        )
        if pending is not None:
            _publish_result(self.table, self._compare(pending), self._raters)
        return self.table.read()

    def _compare(self, pending: DataFrame) -> DataFrame:
        raters = self._raters.read_all()
        old_sets = Sets(
            raters.filter(col("added") <= _get_processed_version(self.table)).drop(
                "added"
            )
        )
        new_sets = Sets(raters.drop("added"))
        min_overlap = ceil(col("size") * (self._threshold * (1 - 1e-12))).alias("need")
        changed_keys = materialize(
            new_sets.sizes.join(pending, "key", "left_semi").select("key", min_overlap)
        )
        matches = new_sets.partners_of(changed_keys).filter(
            jaccard(col("n_shared")) >= self._threshold
        )

        existing = self.table.read().filter("outcome != 'dropped'")
        existing = unaffected = existing.select(*BUSINESS_PAIR, "new_similarity").toDF(
            *KEY_COLUMNS, "same"
        )
        for key in KEY_COLUMNS:
            unaffected = unaffected.join(
                changed_keys.select(col("key").alias(key)), key, "left_anti"
            )
        affected = existing.join(unaffected, KEY_COLUMNS, "left_anti").select(
            *KEY_COLUMNS
        )
        pairs = materialize(affected.union(order_pair_keys(matches, *KEY_COLUMNS)))
        old_scores, new_scores = (
            compute_pair_similarities(sets, pairs).select(
                *KEY_COLUMNS, zeroifnull("similarity").alias(name)
            )
            for sets, name in ((old_sets, "old"), (new_sets, "new"))
        )
        scores = old_scores.join(new_scores, KEY_COLUMNS).union(
            unaffected.select(*KEY_COLUMNS, "same", "same")
        )
        outcome = when(col("old") < self._threshold, "added")
        outcome = outcome.when(col("new") < self._threshold, "dropped").otherwise(
            "kept"
        )
        return scores.select("*", outcome).toDF(*self.table.schema.names)


def fold_in_ratings(
    spark: SparkSession, export_path: str, model_path: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Update a persisted factor model from CSV files of ratings, training it on the first run."""
    stored_model = StoredFactors(spark, model_path)
    lines = parsing.normalize_rating_headers(
        files.read_lines(spark, export_path), headers
    )
    stored_model.create(_parse_valid_ratings(lines), export_id(lines))
    return stored_model.fold_in(lines)


def refresh_similar(
    spark: SparkSession, export_path: str, index_path: str, headers: Sequence[str] = ()
) -> DataFrame:
    """Merge CSV files of ratings into a business similarity index, creating it if needed."""
    index = SimilarityIndex(spark, index_path)
    lines = parsing.normalize_rating_headers(
        files.read_lines(spark, export_path), headers
    )
    index.create(_parse_valid_ratings(lines), export_id(lines))
    return index.merge(lines)


def _parse_valid_ratings(lines: DataFrame) -> DataFrame:
    return (
        parsing.parse_ratings(lines)
        .filter("status = 'ok'")
        .select(*USER_BUSINESS_KEY, "stars")
    )


def _append_and_get_pending(
    log: VersionedTable, df: DataFrame, fingerprint: str, result_table: VersionedTable
) -> DataFrame | None:
    """Append an export to `log`; return the rows not yet applied to `result_table`, or None."""
    log.write_once(df.withColumn("added", lit(log.latest_version() + 1)), fingerprint)
    processed_version = _get_processed_version(result_table)
    return (
        log.read_all().filter(f"added > {processed_version}")
        if log.latest_version() > processed_version
        else None
    )


def _get_processed_version(result_table: VersionedTable) -> int:
    return result_table.notes(result_table.latest_version()).get("covered", 0)


def _publish_result(
    result_table: VersionedTable, df: DataFrame, log: VersionedTable
) -> None:
    result_table.write(
        df, result_table.latest_version() + 1, {"covered": log.latest_version()}
    )
