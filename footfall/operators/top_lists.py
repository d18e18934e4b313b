"""Popularity-based recommendations, and top-k evaluation against held-out ratings."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    least,
    lit,
    log2,
    posexplode,
    zeroifnull,
)

from footfall.operators.cleaning import USER_BUSINESS_KEY, valid_ratings
from footfall.operators.joins import lookup_join, union_all
from footfall.operators.ranking import (
    groups_fit_in_task,
    add_row_number,
    add_group_row_number,
)
from footfall.workspace import materialize


def recommend_popular(rated_pairs: DataFrame, k: int = 5) -> DataFrame:
    """Recommend the `k` most-rated businesses that each user has not rated, ranked in `place`.

    `rated_pairs` must be distinct. A user's p-th unrated business has popularity rank p, plus one
    for each rated business that has fewer than p unrated ones ahead of it. This avoids a cross join
    of users and businesses.
    """
    rater_counts = rated_pairs.groupBy("business_id").count()
    popularity_ranks = materialize(
        add_row_number(rater_counts, [desc("count"), "business_id"], "rank").drop(
            "count"
        )
    )
    ranked = lookup_join(
        rated_pairs.select(*USER_BUSINESS_KEY), popularity_ranks, "business_id"
    )
    fits_in_task = groups_fit_in_task(rated_pairs, ["user_id"])
    numbered = add_group_row_number(
        ranked, ["user_id"], ["rank"], "n_rated", small_groups=fits_in_task
    )
    unrated_ranks = [
        count_if(col("rank") - col("n_rated") < p) + p for p in range(1, k + 1)
    ]
    ranks_by_user = numbered.groupBy("user_id").agg(
        array(*unrated_ranks).alias("ranks")
    )
    exploded = ranks_by_user.select("user_id", posexplode("ranks").alias("at", "rank"))
    recommendations = lookup_join(exploded, popularity_ranks, "rank")
    return recommendations.select(
        "user_id", (col("at") + 1).alias("place"), "business_id"
    )


def evaluate_recommendations(
    recommendations: Mapping[str, DataFrame],
    rated_pairs: DataFrame,
    held_out: DataFrame,
    k: int,
    min_stars: float = 4,
) -> DataFrame:
    """Compute hits, `precision`, `recall` and `ndcg` for each `recommender`'s top-`k` lists.

    A previously unrated business is relevant to a user if their held-out rating is at least
    `min_stars`. Every user with prior ratings and at least one relevant business is evaluated,
    including those with no recommendations.
    """
    relevant = (
        valid_ratings(held_out)
        .filter(col("stars") >= min_stars)
        .select(*USER_BUSINESS_KEY)
        .distinct()
    )
    relevant = lookup_join(
        relevant, rated_pairs.select("user_id").distinct(), "user_id", "left_semi"
    )
    relevant = materialize(relevant.join(rated_pairs, USER_BUSINESS_KEY, "left_anti"))
    relevant_ranks = union_all(
        relevant.join(recs, USER_BUSINESS_KEY, "left").select(
            lit(name).alias("recommender"), "user_id", "place"
        )
        for name, recs in recommendations.items()
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcgs, least(count("*"), lit(k)).cast("int"))
    user_metrics = relevant_ranks.groupBy("recommender", "user_id").agg(
        count("place").alias("n_hits"),
        (count("place") / count("*")).alias("recall"),
        (zeroifnull(F.sum(1 / log2(col("place") + 1))) / ideal_dcg).alias("ndcg"),
    )
    return user_metrics.groupBy("recommender").agg(
        count("*").alias("n_users"),
        F.sum("n_hits").alias("n_hits"),
        (avg("n_hits") / k).alias("precision"),
        avg("recall").alias("recall"),
        avg("ndcg").alias("ndcg"),
    )
