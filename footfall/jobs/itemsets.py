"""Frequent itemset reports and recommendations from CSV files of visits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size

from footfall.functions.text import format_quoted_tuple
from footfall.operators import itemsets
from footfall.operators.baskets import filter_frequent_keys
from footfall.operators.cleaning import USER_BUSINESS_KEY
from footfall.operators.joins import union_all
from footfall.operators.overlap import Sets
from footfall.sources import files, sinks
from footfall.workspace import materialize

# Maps each case to its (item column, basket id column).
BASKET_COLUMNS_BY_CASE = {1: ("business_id", "user_id"), 2: ("user_id", "business_id")}


def frequent_sets(
    spark: SparkSession,
    case: int,
    support: int,
    visits_path: str,
    output_path: str,
    chunks: int = 1,
    multi_line: bool = False,
    headers: Sequence[str] = files.DEFAULT_HEADERS,
) -> DataFrame:
    """Report itemsets of businesses (case 1) or users (case 2) in at least `support` baskets."""
    if case not in BASKET_COLUMNS_BY_CASE:
        raise ValueError(f"case must be one of {sorted(BASKET_COLUMNS_BY_CASE)}")
    items = Sets.of(
        files.read_visits(spark, visits_path, multi_line, headers),
        *BASKET_COLUMNS_BY_CASE[case],
    )
    return _mine_and_report(items, support, chunks, output_path)


def active_user_sets(
    spark: SparkSession,
    threshold: int,
    support: int,
    visits_path: str,
    output_path: str,
    chunks: int = 1,
    multi_line: bool = False,
    headers: Sequence[str] = files.DEFAULT_HEADERS,
) -> DataFrame:
    """Report frequent itemsets of businesses among users with more than `threshold` visits."""
    visits = files.read_visits(spark, visits_path, multi_line, headers)
    items = Sets.of(
        filter_frequent_keys(visits, "user_id", threshold), *BASKET_COLUMNS_BY_CASE[1]
    )
    return _mine_and_report(items, support, chunks, output_path)


def recommend_by_rules(
    spark: SparkSession,
    support: int,
    confidence: float,
    visits_path: str,
    output_path: str,
    multi_line: bool = False,
    headers: Sequence[str] = files.DEFAULT_HEADERS,
) -> DataFrame:
    """Recommend businesses by applying association rules to each user's basket; write as Parquet."""
    visits = files.read_visits(spark, visits_path, multi_line, headers)
    items, businesses, users = Sets.of(visits, *BASKET_COLUMNS_BY_CASE[1]).coded()
    frequent = itemsets.frequent_itemsets(items, support)
    rules = itemsets.derive_association_rules(
        frequent, items.popularity.count(), confidence
    )
    decoded = businesses.decode(
        users.decode(itemsets.apply_association_rules(items, rules), "member"), "key"
    )
    recommendations = materialize(
        decoded.toDF(*USER_BUSINESS_KEY, "n_rules", "confidence")
    )
    recommendations.write.parquet(output_path)
    return recommendations


def _mine_and_report(
    items: Sets, support: int, chunks: int, output_path: str
) -> DataFrame:
    """Write the candidate and frequent itemsets, sorted by size and items; return the latter."""
    candidates, frequent = itemsets.two_pass_itemsets(items, support, chunks)
    sections = {"Candidates:": candidates, "\nFrequent Itemsets:": frequent}
    parts = []
    for section_no, (title, df) in enumerate(sections.items()):
        parts.append(
            df.sparkSession.range(1).select(lit(section_no), array(), lit(title))
        )
        parts.append(
            df.select(lit(section_no), "items", format_quoted_tuple(col("items")))
        )
    report = union_all(part.toDF("section", "items", "line") for part in parts)
    sinks.write_text(
        report, output_path, col("line"), ["section", size("items"), "items"]
    )
    return frequent
