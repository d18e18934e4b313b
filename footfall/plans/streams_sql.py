"""DuckDB SQL queries for the final results of the exact streaming jobs."""

from footfall.plans.inputs_sql import CLEAN_ARRIVALS, CLEAN_RATINGS
from footfall.plans.itemsets_sql import BUSINESS_OVERLAP
from footfall.plans.recommendation_sql import PAIR_CONTEXT
from footfall.plans.reviews_sql import CITY_MEANS
from footfall.plans.sketches_sql import BLOOM_FPR_BACKFILL, WINDOW_ESTIMATE_BACKFILL

STREAM_BLOOM_FPR_LOG = BLOOM_FPR_BACKFILL

STREAM_DISTINCT_ESTIMATE_LOG = WINDOW_ESTIMATE_BACKFILL

STREAM_RECEIVER_LOG = f"""
WITH {CLEAN_ARRIVALS},
intervals AS (
    SELECT unnest(generate_series(min(interval_end), max(interval_end) + 60, 10)) AS ends
    FROM clean_arrivals
)
SELECT to_timestamp(ends) AS batch_end,
       max(arrival_no) OVER (ORDER BY ends, arrival_no) AS arrival_no, user_id
FROM intervals LEFT JOIN clean_arrivals ON interval_end = ends
"""

STREAM_ARRIVAL_ARCHIVE = f"""
WITH {CLEAN_ARRIVALS}
SELECT seq, received_at, to_timestamp(interval_end) AS batch_end, user_id FROM clean_arrivals
"""

STREAM_EVENT_TIME_DISTINCT = f"""
WITH {CLEAN_ARRIVALS}
SELECT to_timestamp(ends) AS window_end, count(*) AS n_arrivals, count(DISTINCT user_id) AS n_users
FROM (
    SELECT floor(epoch_us(sent_at) / 1e7) * 10 + unnest([10, 20, 30]) AS ends, user_id
    FROM clean_arrivals WHERE epoch_us(received_at) - epoch_us(sent_at) <= 60000000
)
GROUP BY ends
"""

STREAM_CITY_STARS = CITY_MEANS

STREAM_TOP_BUSINESSES = """
SELECT review_year,
       row_number() OVER (
           PARTITION BY review_year ORDER BY count(*) DESC, business_id
       )::INT AS place,
       business_id, count(*) AS n_reviews
FROM (SELECT year(make_timestamp(epoch_us(reviewed_at)))::INT AS review_year, * FROM reviews)
WHERE review_year IS NOT NULL AND business_id IS NOT NULL
GROUP BY review_year, business_id QUALIFY place <= 10
"""

STREAM_LATEST_RATING_MEANS = f"""
WITH {CLEAN_RATINGS}
SELECT business_id, count(*) AS n_raters, avg(stars) AS mean_stars FROM standing GROUP BY ALL
"""

STREAM_RATING_PREDICTIONS = f"""
SELECT line_no, user_id, business_id, coalesce(business_mean, catalog_stars, 4.0) AS prediction,
       CASE WHEN business_known THEN 'training' WHEN catalog_stars IS NOT NULL THEN 'catalog'
            ELSE 'default' END AS basis
FROM ({PAIR_CONTEXT})
"""

STREAM_FREQUENT_PAIRS = f"""
SELECT business_id_1, business_id_2, n_shared AS support FROM ({BUSINESS_OVERLAP})
WHERE n_shared >= 10
"""

STREAM_USER_SESSIONS = """
WITH marked AS (
    SELECT user_id, sent_at, coalesce(
        sent_at > lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at) + INTERVAL 300 SECONDS,
        true) AS opens
    FROM arrivals WHERE user_id <> '' AND sent_at IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY sent_at) AS session FROM marked
)
SELECT user_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS n_arrivals
FROM numbered GROUP BY user_id, session
"""
