"""DuckDB SQL for the ingestion and upsert queries."""

from footfall.plans.inputs_sql import (
    CLEAN_RATINGS,
    CLEAN_VISITS,
    CURRENT_LISTINGS,
    PARSED_BUSINESSES,
    PARSED_RATINGS,
    PARSED_REVIEWS,
)

INPUT_QUALITY_REPORT = f"""
WITH {PARSED_REVIEWS}, {PARSED_BUSINESSES}, {PARSED_RATINGS},
json_lines AS (
    SELECT 'review_lines' AS source_table, line_no, raw_line, doc, stars,
           user_id IS NULL OR business_id IS NULL AS lacks_id
    FROM parsed_reviews
    UNION ALL
    SELECT 'business_lines', line_no, raw_line, doc, stars, business_id IS NULL
    FROM parsed_businesses
),
statuses AS (
    SELECT source_table, line_no,
           CASE WHEN coalesce(raw_line, '') IN ('', chr(13)) THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN lacks_id THEN 'missing_id'
                WHEN stars BETWEEN 1 AND 5 THEN 'ok'
                ELSE 'bad_stars' END AS status
    FROM json_lines
    UNION ALL
    SELECT 'rating_lines', line_no, status FROM parsed_ratings
)
SELECT source_table, status, count(*) AS n_lines, min(line_no) AS first_line_no
FROM statuses GROUP BY ALL
"""

LOAD_VISITS_CSV = f"WITH {CLEAN_VISITS} FROM clean_visits"

LOAD_REVIEWS_JSON = rf"""
WITH {PARSED_REVIEWS}
SELECT review_id, user_id, business_id, stars,
       CASE WHEN regexp_full_match(date_text, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS reviewed_at,
       review_text
FROM parsed_reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

LOAD_BUSINESSES_JSON = f"""
WITH {PARSED_BUSINESSES}
SELECT line_no, business_id, business_name, city, stars, review_count
FROM parsed_businesses WHERE business_id IS NOT NULL
"""

LOAD_RATINGS_CSV = f"""
WITH {PARSED_RATINGS}
SELECT user_id, business_id, stars FROM parsed_ratings WHERE status = 'ok'
"""

CATALOG_UPSERT = f"""
WITH {CURRENT_LISTINGS},
newer AS (
    SELECT * FROM ({LOAD_BUSINESSES_JSON})
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
)
SELECT * EXCLUDE (line_no), 'replaced' AS outcome FROM newer SEMI JOIN listings USING (business_id)
UNION ALL
SELECT * EXCLUDE (line_no), 'inserted' FROM newer ANTI JOIN listings USING (business_id)
UNION ALL
SELECT * EXCLUDE (line_no), 'kept' FROM listings ANTI JOIN newer USING (business_id)
"""

RATINGS_UPSERT = f"""
WITH {CLEAN_RATINGS}, {PARSED_RATINGS},
newer AS (
    SELECT user_id, business_id, arg_max(stars, line_no) AS stars
    FROM parsed_ratings WHERE status = 'ok' GROUP BY ALL
)
SELECT user_id, business_id, coalesce(n.stars, s.stars) AS stars, s.stars AS previous_stars,
       CASE WHEN s.stars IS NULL THEN 'inserted' WHEN n.stars IS NULL THEN 'kept'
            ELSE 'replaced' END AS outcome
FROM standing s FULL JOIN newer n USING (user_id, business_id)
"""

BUSINESS_STATS_REFRESH = f"""
WITH {PARSED_REVIEWS}
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (is_new) AS n_new,
       avg(stars) AS mean_stars
FROM (
    SELECT business_id, stars, false AS is_new FROM reviews
    UNION ALL
    SELECT business_id, stars, true FROM parsed_reviews
)
WHERE business_id IS NOT NULL GROUP BY business_id
"""

ID_DICTIONARIES = """
WITH pairs AS (FROM ratings UNION ALL FROM test_pairs)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM (
    SELECT 'user' AS kind, user_id AS id FROM pairs
    UNION
    SELECT 'business', business_id FROM pairs
)
WHERE id IS NOT NULL
"""

ENCODED_RATING_MATRIX = f"""
WITH {CLEAN_RATINGS}, ids AS ({ID_DICTIONARIES})
SELECT u.idx AS user_idx, b.idx AS business_idx, stars
FROM standing
JOIN ids u ON u.kind = 'user' AND u.id = user_id
JOIN ids b ON b.kind = 'business' AND b.id = business_id
"""
