"""DuckDB SQL equivalents of the Bloom filter and window count queries on a recorded stream."""

from footfall.functions.hashing import COEFFICIENTS
from footfall.plans.inputs_sql import CLEAN_ARRIVALS


def id_hashes_cte(modulus: int) -> str:
    """Build the `hashes(user_id, a, hashed)` CTE, with one row per id and affine hash function."""
    return f"""
hashes AS (
    SELECT user_id, a, (a * x + b) % {modulus} AS hashed
    FROM (
        SELECT user_id,
               list_reduce(
                   [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(user_id), '..')],
                   lambda so_far, byte: (so_far * 256 + byte) % {modulus}
               ) AS x,
               unnest({[a for a, _ in COEFFICIENTS]}) AS a,
               unnest({[b for _, b in COEFFICIENTS]}) AS b
        FROM (SELECT DISTINCT user_id FROM clean_arrivals)
    )
)"""


_WINDOW_CTES = """
attendance AS (SELECT interval_end + unnest([0, 10, 20]) AS ends, user_id FROM clean_arrivals),
all_windows AS (SELECT unnest(generate_series(min(ends), max(ends), 10)) AS ends FROM attendance)"""

BLOOM_FILTER_BITS = f"""
WITH {CLEAN_ARRIVALS}, {id_hashes_cte(69997)}
SELECT hashed::INT AS bit_no, arg_min(seq, arrival_no) AS first_seq
FROM clean_arrivals JOIN hashes USING (user_id) GROUP BY hashed
"""

BLOOM_SEEN_BEFORE = f"""
WITH {CLEAN_ARRIVALS}, {id_hashes_cte(69997)}
SELECT seq, user_id, bool_and(bit_was_set) AS maybe_seen, bool_and(id_came_before) AS really_seen
FROM (
    SELECT seq, user_id,
           min(arrival_no) OVER (PARTITION BY hashed) < arrival_no AS bit_was_set,
           min(arrival_no) OVER (PARTITION BY user_id) < arrival_no AS id_came_before
    FROM clean_arrivals JOIN hashes USING (user_id)
)
GROUP BY ALL
"""

BLOOM_FPR_BACKFILL = f"""
WITH {CLEAN_ARRIVALS},
counts AS (
    SELECT interval_end, count(*) AS n_new, count(*) FILTER (maybe_seen) AS n_false
    FROM clean_arrivals JOIN ({BLOOM_SEEN_BEFORE}) USING (seq) WHERE NOT really_seen GROUP BY ALL
),
intervals AS (
    SELECT unnest(generate_series(min(interval_end), max(interval_end), 10)) AS interval_end
    FROM clean_arrivals
)
SELECT to_timestamp(interval_end) AS batch_end,
       sum(n_false) OVER so_far / sum(n_new) OVER so_far AS fpr
FROM intervals LEFT JOIN counts USING (interval_end)
WINDOW so_far AS (ORDER BY interval_end)
"""

WINDOW_DISTINCT_BACKFILL = f"""
WITH {CLEAN_ARRIVALS}, {_WINDOW_CTES}
SELECT to_timestamp(ends) AS window_end, count(user_id) AS n_arrivals,
       count(DISTINCT user_id) AS n_users
FROM all_windows LEFT JOIN attendance USING (ends) GROUP BY ends
"""

WINDOW_ESTIMATE_BACKFILL = f"""
WITH {CLEAN_ARRIVALS}, {_WINDOW_CTES}, {id_hashes_cte(13687)},
registers AS (
    SELECT ends, count(DISTINCT user_id) AS n_users,
           max(length(regexp_extract(bin(hashed % 1024), '0*$'))) AS zeros
    FROM attendance JOIN hashes USING (user_id) GROUP BY ends, a
)
SELECT to_timestamp(ends) AS window_end, coalesce(max(n_users), 0) AS ground_truth,
       coalesce(floor(avg(pow(2, zeros))), 0)::BIGINT AS estimation
FROM all_windows LEFT JOIN registers USING (ends) GROUP BY ends
"""
