"""DuckDB SQL equivalents of the exact similarity queries, comparing all overlapping pairs."""

from footfall.plans.inputs_sql import CLEAN_VISITS, PARSED_RATINGS

RATER_SIMILARITIES = """
raters AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM ratings)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
similarities AS (
    SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS n_shared,
           a.size + b.size - n_shared AS n_either, n_shared / n_either AS similarity
    FROM raters a JOIN raters b USING (user_id) WHERE a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
)"""

SIMILAR_BUSINESSES_REPORT = f"""
WITH {RATER_SIMILARITIES}
SELECT business_id AS business_id_1, neighbour_id AS business_id_2, similarity
FROM similarities WHERE business_id < neighbour_id AND similarity >= 0.5
"""

SIMILAR_BUSINESSES_REFRESH = f"""
WITH {PARSED_RATINGS},
before AS (WITH {RATER_SIMILARITIES} FROM similarities),
extended AS (
    SELECT user_id, business_id FROM ratings
    UNION SELECT user_id, business_id FROM parsed_ratings WHERE status = 'ok'
),
after AS (WITH ratings AS (FROM extended), {RATER_SIMILARITIES} FROM similarities)
SELECT business_id AS business_id_1, neighbour_id AS business_id_2,
       coalesce(before.similarity, 0) AS old_similarity, after.similarity AS new_similarity,
       CASE WHEN old_similarity < 0.5 THEN 'added' WHEN new_similarity < 0.5 THEN 'dropped'
            ELSE 'kept' END AS outcome
FROM after LEFT JOIN before USING (business_id, neighbour_id)
WHERE business_id < neighbour_id AND greatest(old_similarity, new_similarity) >= 0.5
"""

BUNDLE_PAIR_JACCARD = f"""
WITH {RATER_SIMILARITIES},
members AS (SELECT bundle_id, unnest(business_ids) AS business_id FROM bundles),
sized AS (
    SELECT bundle_id, business_id, coalesce(size, 0) AS size
    FROM members LEFT JOIN (SELECT DISTINCT business_id, size FROM raters) USING (business_id)
),
counted AS (
    SELECT DISTINCT a.business_id AS business_id_1, b.business_id AS business_id_2,
           coalesce(s.n_shared, 0) AS n_shared, coalesce(s.n_either, a.size + b.size) AS n_either
    FROM sized a
    JOIN sized b ON a.bundle_id = b.bundle_id AND a.business_id < b.business_id
    LEFT JOIN similarities s ON s.business_id = a.business_id AND s.neighbour_id = b.business_id
)
SELECT *, n_shared / nullif(n_either, 0) AS similarity FROM counted
"""

SIMILAR_USERS_EXACT = f"""
WITH {CLEAN_VISITS},
regulars AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM visited QUALIFY size >= 7)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM regulars a JOIN regulars b USING (business_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.5
"""

NEAREST_BUSINESSES = f"""
WITH {RATER_SIMILARITIES}
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY similarity DESC, neighbour_id
       )::INT AS place,
       neighbour_id, similarity
FROM similarities QUALIFY place <= 5
"""

SIMILAR_BUSINESS_GROUPS = f"""
WITH RECURSIVE {RATER_SIMILARITIES},
links AS (SELECT business_id, neighbour_id FROM similarities WHERE similarity >= 0.5),
reach(origin, business_id) AS (
    SELECT business_id, business_id FROM links
    UNION
    SELECT origin, neighbour_id FROM reach JOIN links USING (business_id)
)
SELECT business_id, min(origin) AS group_id, count(*) AS n_members FROM reach GROUP BY business_id
"""
