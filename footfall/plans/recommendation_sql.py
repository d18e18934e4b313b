"""DuckDB SQL for the rule-based and neighbourhood queries, using all-pairs correlations."""

from footfall.plans.inputs_sql import CLEAN_RATINGS, CURRENT_LISTINGS


def pearson(key: str, join_key: str) -> str:
    """Return the `pearson(a, b, ...)` CTE for ordered pairs of `key` values sharing `join_key`."""
    return f"""
pearson AS (
    SELECT *,
           sxy / sqrt(nullif(sxx * syy, 0)) AS weight,
           sxy / nullif(sxx * syy, 0) AS weight_unrooted
    FROM (
        SELECT x.{key} AS a, y.{key} AS b, count(*) AS n_common, avg(y.stars) AS mean_b,
               (n_common * sum(x.stars * y.stars) - sum(x.stars) * sum(y.stars)) / n_common AS sxy,
               (n_common * sum(x.stars * x.stars) - sum(x.stars) * sum(x.stars)) / n_common AS sxx,
               (n_common * sum(y.stars * y.stars) - sum(y.stars) * sum(y.stars)) / n_common AS syy
        FROM standing x JOIN standing y USING ({join_key}) WHERE x.{key} <> y.{key}
        GROUP BY a, b
    )
)"""


def clamp(stars: str) -> str:
    return f"CASE WHEN {stars} < 1 THEN 1 WHEN {stars} > 5 THEN 5 ELSE {stars} END"


def item_scores_cte(weight_expr: str, divisor: float) -> str:
    """Return CTEs that define item-based `scores(line_no, score)`, excluding cold-start requests.

    Each score uses the top `1 / divisor` of the user's other ratings with a non-null
    `weight_expr`, ranked by that weight.
    """
    return f"""
weighted AS (
    SELECT line_no, s.business_id AS other, s.stars, {weight_expr} AS w
    FROM context c
    JOIN standing s ON s.user_id = c.user_id AND s.business_id <> c.business_id
    LEFT JOIN pearson ON a = c.business_id AND b = s.business_id
    WHERE business_known
),
scores AS (
    SELECT line_no, {clamp("sum(w * stars) / nullif(sum(abs(w)), 0)")} AS score
    FROM (
        SELECT * FROM weighted WHERE w IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY round(w, 9) DESC, other)
                <= ceil(count(*) OVER (PARTITION BY line_no) / {divisor})
    )
    GROUP BY line_no
)"""


_ITEM_PEARSON_CTES = pearson("business_id", "user_id")
_USER_PEARSON_CTES = pearson("user_id", "business_id")
_IMPUTED_SCORES_CTES = item_scores_cte(
    "if(n_common IS NULL, 0.3, coalesce(weight, 0.5))", 1.5
)

POPULARITY_WEIGHTS = f"""
WITH {CURRENT_LISTINGS}
SELECT business_id, review_count,
       review_count / (SELECT nullif(max(review_count), 0) FROM businesses) AS alpha
FROM listings
"""

PAIR_CONTEXT = f"""
WITH {CLEAN_RATINGS}, {CURRENT_LISTINGS},
user_means AS (SELECT user_id, avg(stars) AS user_mean FROM clean_ratings GROUP BY ALL),
business_means AS (SELECT business_id, avg(stars) AS business_mean FROM clean_ratings GROUP BY ALL)
SELECT t.line_no, user_id, business_id, user_mean, business_mean, listings.stars AS catalog_stars,
       user_mean IS NOT NULL AS user_known, business_mean IS NOT NULL AS business_known
FROM test_pairs t
LEFT JOIN user_means USING (user_id)
LEFT JOIN business_means USING (business_id)
LEFT JOIN listings USING (business_id)
WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

PREDICT_CATALOG_FIRST = f"""
SELECT line_no, user_id, business_id,
       coalesce(catalog_stars, if(user_known AND business_known, business_mean, 4.0)) AS prediction
FROM ({PAIR_CONTEXT})
"""

PREDICT_MEAN_FIRST = f"""
SELECT line_no, user_id, business_id, coalesce(business_mean, catalog_stars, 4.0) AS prediction
FROM ({PAIR_CONTEXT})
"""

PREDICT_HYBRID_SWITCH = f"""
WITH {CLEAN_RATINGS}, {_ITEM_PEARSON_CTES}, context AS ({PAIR_CONTEXT}), {_IMPUTED_SCORES_CTES}
SELECT line_no, user_id, business_id, coalesce(catalog_stars, score, 4.0) AS prediction
FROM context LEFT JOIN scores USING (line_no)
"""

PREDICT_HYBRID_BLEND = f"""
WITH {CLEAN_RATINGS}, {_ITEM_PEARSON_CTES}, context AS ({PAIR_CONTEXT}), {_IMPUTED_SCORES_CTES}
SELECT line_no, user_id, business_id,
       coalesce(
           (1 - coalesce(alpha, 0)) * score + coalesce(alpha, 0) * catalog_stars,
           score, catalog_stars, 4.0
       ) AS prediction
FROM context LEFT JOIN scores USING (line_no) LEFT JOIN ({POPULARITY_WEIGHTS}) USING (business_id)
"""

PREDICT_ITEM_CF = f"""
WITH {CLEAN_RATINGS}, {_ITEM_PEARSON_CTES}, context AS ({PAIR_CONTEXT}), {item_scores_cte("weight", 1.75)}
SELECT line_no, user_id, business_id,
       if(user_known AND business_known, coalesce(score, 4.5), 4.0) AS prediction
FROM context LEFT JOIN scores USING (line_no)
"""

PREDICT_USER_CF = f"""
WITH {CLEAN_RATINGS}, {_USER_PEARSON_CTES}, context AS ({PAIR_CONTEXT}),
offsets AS (
    SELECT line_no,
           sum(weight * (stars - mean_b)) / nullif(sum(abs(weight)), 0) AS rooted,
           sum(weight_unrooted * (stars - mean_b))
               / nullif(sum(abs(weight_unrooted)), 0) AS unrooted
    FROM context c
    JOIN standing s USING (business_id)
    JOIN pearson ON a = c.user_id AND b = s.user_id
    GROUP BY line_no
)
SELECT line_no, user_id, business_id,
       coalesce({clamp("user_mean + rooted")}, 4.0) AS prediction,
       coalesce({clamp("user_mean + unrooted")}, 4.0) AS prediction_unrooted
FROM context LEFT JOIN offsets USING (line_no)
"""

BASELINE_RMSE_BY_SEGMENT = f"""
SELECT coalesce(kind, 'all') AS segment, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM (
    SELECT CASE WHEN user_known AND business_known THEN 'warm' WHEN business_known THEN 'cold_user'
                WHEN user_known THEN 'cold_business' ELSE 'cold_both' END AS kind,
           coalesce(business_mean, catalog_stars, 4.0) - stars AS error
    FROM ({PAIR_CONTEXT}) JOIN test_pairs USING (line_no) WHERE stars IS NOT NULL
)
GROUP BY ROLLUP (kind) HAVING n_scored > 0
"""

PREDICTOR_LEADERBOARD = f"""
WITH predictions(predictor, line_no, prediction) AS (
    SELECT 'predict_catalog_first', line_no, prediction FROM ({PREDICT_CATALOG_FIRST})
    UNION ALL SELECT 'predict_mean_first', line_no, prediction FROM ({PREDICT_MEAN_FIRST})
    UNION ALL SELECT 'predict_hybrid_switch', line_no, prediction FROM ({PREDICT_HYBRID_SWITCH})
    UNION ALL SELECT 'predict_user_cf', line_no, prediction FROM ({PREDICT_USER_CF})
    UNION ALL SELECT 'predict_item_cf', line_no, prediction FROM ({PREDICT_ITEM_CF})
    UNION ALL SELECT 'predict_hybrid_blend', line_no, prediction FROM ({PREDICT_HYBRID_BLEND})
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 6), predictor)::INT AS place
FROM (
    SELECT predictor, count(*) AS n_scored, sqrt(avg(pow(prediction - stars, 2))) AS rmse
    FROM predictions JOIN test_pairs USING (line_no) WHERE stars IS NOT NULL GROUP BY predictor
)
"""

USER_SIMILARITY = f"""
WITH {CLEAN_RATINGS}, {_USER_PEARSON_CTES}
SELECT a AS user_a, b AS user_b, n_common, weight, weight_unrooted
FROM pearson WHERE a < b AND weight IS NOT NULL
"""

BUSINESS_SIMILARITY = f"""
WITH {CLEAN_RATINGS}, {_ITEM_PEARSON_CTES}
SELECT a AS business_id_1, b AS business_id_2, n_common, weight
FROM pearson WHERE a < b AND weight IS NOT NULL
"""

BUSINESS_NEIGHBOURHOODS = f"""
WITH {CLEAN_RATINGS}, {_ITEM_PEARSON_CTES}
SELECT a AS business_id,
       row_number() OVER (PARTITION BY a ORDER BY round(weight, 9) DESC, b) AS place,
       b AS neighbour_id, weight, count(*) OVER (PARTITION BY a) AS n_candidates
FROM pearson WHERE weight IS NOT NULL QUALIFY place <= ceil(n_candidates / 1.75)
"""

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH {CLEAN_RATINGS}, {_ITEM_PEARSON_CTES},
nominees AS (
    SELECT a, b, weight FROM pearson WHERE weight > 0
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY round(weight, 9) DESC, b) <= 10
),
scores AS (
    SELECT user_id, b AS business_id, sum(weight * stars) / sum(weight) AS score
    FROM standing JOIN nominees ON a = standing.business_id GROUP BY user_id, b
)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 9) DESC, business_id
       )::INT AS place,
       business_id, score
FROM scores ANTI JOIN standing USING (user_id, business_id) QUALIFY place <= 5
"""

RECOMMENDATION_RANKING_QUALITY = f"""
WITH {CLEAN_RATINGS},
likes AS (
    SELECT DISTINCT user_id, business_id
    FROM test_pairs SEMI JOIN standing USING (user_id)
    ANTI JOIN standing s USING (user_id, business_id)
    WHERE stars >= 4 AND business_id IS NOT NULL
),
lists AS (
    SELECT 'neighbours' AS recommender, user_id, business_id, place
    FROM ({NEIGHBOUR_RECOMMENDATIONS})
    UNION ALL
    SELECT 'popular', user_id, business_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, business_id) AS place
    FROM (SELECT DISTINCT user_id FROM standing)
    CROSS JOIN (SELECT business_id, count(*) AS n FROM standing GROUP BY ALL)
    ANTI JOIN standing USING (user_id, business_id)
    QUALIFY place <= 5
),
users AS (
    SELECT recommender, count(place) AS hits, count(*) AS n_liked, sum(1 / log2(place + 1)) AS gain
    FROM likes CROSS JOIN (VALUES ('neighbours'), ('popular')) t(recommender)
    LEFT JOIN lists USING (recommender, user_id, business_id)
    GROUP BY recommender, user_id
),
ideals AS (SELECT p, sum(1 / log2(p + 1)) OVER (ORDER BY p) AS ideal FROM range(1, 6) t(p))
SELECT recommender, count(*) AS n_users, sum(hits)::BIGINT AS n_hits, avg(hits) / 5 AS precision,
       avg(hits / n_liked) AS recall, avg(coalesce(gain, 0) / ideal) AS ndcg
FROM users JOIN ideals ON p = least(n_liked, 5) GROUP BY recommender
"""
