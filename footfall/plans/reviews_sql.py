"""DuckDB SQL for the review queries."""

from footfall.plans.inputs_sql import PARSED_BUSINESSES, PARSED_REVIEWS

REVIEW_SUMMARY_REPORT = f"""
WITH {PARSED_REVIEWS},
usable AS (SELECT * FROM parsed_reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
top_users AS (
    SELECT user_id AS id, count(*) AS n FROM usable GROUP BY id ORDER BY n DESC, id LIMIT 10
),
top_businesses AS (
    SELECT business_id AS id, count(*) AS n FROM usable GROUP BY id ORDER BY n DESC, id LIMIT 10
)
SELECT count(*) AS n_review,
       count(*) FILTER (starts_with(date_text, '2018-')) AS n_review_2018,
       count(DISTINCT user_id) AS n_user,
       (SELECT coalesce(list(t ORDER BY n DESC, id), []) FROM top_users t) AS top10_user,
       count(DISTINCT business_id) AS n_business,
       (SELECT coalesce(list(t ORDER BY n DESC, id), []) FROM top_businesses t) AS top10_business
FROM usable
"""

CITY_STARS_REPORT = f"""
WITH {PARSED_REVIEWS}, {PARSED_BUSINESSES}
SELECT city, avg(r.stars) AS stars, row_number() OVER (ORDER BY avg(r.stars) DESC, city) AS place
FROM parsed_reviews r JOIN parsed_businesses b USING (business_id)
WHERE r.stars IS NOT NULL AND city IS NOT NULL
GROUP BY city
"""

REVIEWS_OF_YEAR = (
    "SELECT * FROM reviews WHERE year(make_timestamp(epoch_us(reviewed_at))) = 2018"
)

REVIEWS_WITH_CITY = """
SELECT review_id, user_id, business_id, r.stars, line_no AS listing_no, city,
       b.stars AS catalog_stars
FROM reviews r JOIN businesses b USING (business_id)
"""

USER_REVIEW_STATS = """
SELECT user_id,
       count(*) AS n_reviews,
       count(*) FILTER (year(make_timestamp(epoch_us(reviewed_at))) = 2018) AS n_reviews_2018,
       count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_BUSINESSES_BY_REVIEWS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, business_id)::INT AS place,
       business_id, count(*) AS n_reviews
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id QUALIFY place <= 10
"""

CITY_MEANS = """
SELECT city, count(*) AS n_reviews, avg(r.stars) AS stars
FROM reviews r JOIN businesses b USING (business_id)
WHERE r.stars IS NOT NULL AND city IS NOT NULL
GROUP BY city
"""

TOP_CITIES_BY_STARS = f"""
SELECT row_number() OVER (ORDER BY stars DESC, city)::INT AS place, city, stars, n_reviews
FROM ({CITY_MEANS}) QUALIFY place <= 10
"""
