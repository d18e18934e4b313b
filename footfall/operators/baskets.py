"""Visit baskets and co-visited business pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from footfall.operators.cleaning import get_latest_listings, drop_nulls
from footfall.operators.joins import SideTable, lookup_join
from footfall.operators.overlap import KEY_COLUMNS, Sets, order_pair_keys
from footfall.operators.ranking import add_group_row_number, top_k_per_group
from footfall.workspace import materialize

BUSINESS_PAIR = ["business_id_1", "business_id_2"]


def build_baskets(df: DataFrame, key: str, member_col: str) -> DataFrame:
    """Return each key's `n_rows`, including duplicates, and its sorted distinct `members`.

    Each basket must fit in one row, so this is meant for export. Use `paginate_baskets` for
    arbitrarily large baskets. The mining operators work on the unaggregated rows.
    """
    members = sort_array(collect_set(member_col)).alias("members")
    return df.groupBy(key).agg(count("*").alias("n_rows"), members)


def paginate_baskets(
    df: DataFrame, keys: list[str], member_col: str, page_size: int
) -> DataFrame:
    """Split each key's sorted distinct `members` into 1-based pages and add the total `n_members`.

    Row numbering is distributed, so a large basket can span multiple tasks.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered_df = add_group_row_number(
        df.select(*keys, member_col).distinct(), keys, [member_col], "place"
    )
    sizes_df = numbered_df.groupBy(*keys).agg(count("*").alias("n_members"))
    page_no = expr(f"(place - 1) div {page_size} + 1 AS page_no")
    members = sort_array(collect_list(member_col)).alias("members")
    return lookup_join(numbered_df.groupBy(*keys, page_no).agg(members), sizes_df, keys)


def filter_frequent_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keep rows whose key occurs more than `threshold` times, counting duplicates."""
    frequent_keys_df = df.groupBy(key).count().filter(col("count") > threshold)
    return lookup_join(df, frequent_keys_df.select(key), key, "left_semi")


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per pair of distinct elements, with `key_a < key_b`."""
    sorted_df = df.withColumn(
        array_col, sort_array(array_distinct(array_compact(array_col)))
    )
    exploded_df = sorted_df.select(
        "*", posexplode(array_col).alias("_position", "key_a")
    )
    suffix = F.slice(array_col, col("_position") + 2, size(array_col))
    return exploded_df.withColumn("key_b", explode(suffix)).drop(array_col, "_position")


def top_pairs_per_city(
    visits: DataFrame, businesses: DataFrame, k: int = 3
) -> DataFrame:
    """Return the `k` business pairs with the most shared visitors in each city.

    Pairs among a city's most visited businesses give a lower bound on its k-th highest count, and
    the overlap search finds all pairs that reach it. Pairs with one shared visitor are ranked by id
    alone, so only each visitor's first `k + 1` businesses in the city can contribute such pairs.
    """
    cities = materialize(drop_nulls(get_latest_listings(businesses, "city"), "city"))
    city_visits = materialize(visits.distinct().join(cities, "business_id"))
    lower_bound = coalesce("floor", lit(1))
    city_visits = _compute_city_lower_bounds(city_visits, k).attach(city_visits, "city")

    visitors = city_visits.select("business_id", struct("user_id", "city"), lower_bound)
    visitors = Sets(visitors.toDF("key", "member", "value"))
    frequent_pairs = visitors.pairs_sharing(greatest("value", lit(2)))
    capped_visits = top_k_per_group(
        city_visits.filter(lower_bound == 1),
        ["user_id", "city"],
        ["business_id"],
        k + 1,
    )
    fallback_pairs = _count_shared_visitors(capped_visits).drop("city")
    pairs = (
        fallback_pairs.union(
            order_pair_keys(frequent_pairs, *BUSINESS_PAIR, "n_shared")
        )
        .groupBy(*BUSINESS_PAIR)
        .agg(F.max("n_shared").alias("n_shared"))
        .join(cities.withColumnRenamed("business_id", "business_id_1"), "business_id_1")
    )
    return _select_top_pairs(pairs, k).select(
        "city", "place", *BUSINESS_PAIR, "n_shared"
    )


def _compute_city_lower_bounds(city_visits: DataFrame, k: int) -> SideTable:
    counts = city_visits.groupBy("city", "business_id").count()
    top_businesses = top_k_per_group(
        counts, ["city"], [desc("count"), "business_id"], 8 * k
    )
    top_business_visits = lookup_join(
        city_visits, top_businesses.select("business_id"), "business_id", "left_semi"
    )
    kth_pairs = _select_top_pairs(
        _count_shared_visitors(top_business_visits), k
    ).filter(col("place") == k)
    return SideTable.of(kth_pairs.select("city", col("n_shared").alias("floor")))


def _count_shared_visitors(city_visits: DataFrame) -> DataFrame:
    """Count `n_shared` per city and pair. Visits must be capped at a few per user and city."""
    baskets = city_visits.groupBy("user_id", "city").agg(
        collect_list("business_id").alias("ids")
    )
    counts = explode_pairs(baskets, "ids").groupBy("city", *KEY_COLUMNS).count()
    return counts.toDF("city", *BUSINESS_PAIR, "n_shared")


def _select_top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, ["city"], [desc("n_shared"), *BUSINESS_PAIR], k)
