"""DuckDB SQL for the basket and itemset queries."""

from footfall.plans.inputs_sql import CLEAN_VISITS, CURRENT_LISTINGS


def frequent_sets(basket_items_sql: str) -> str:
    """Return CTEs that define `frequent(chunk, items, support)`.

    `basket_items_sql` must select `chunk, basket, item, need`, where `need` is the minimum
    support. Each itemset is extended recursively by every larger item that forms a frequent
    pair with its last item.
    """
    return f"""
contents AS (
    SELECT * FROM ({basket_items_sql}) t(chunk, basket, item, need)
    QUALIFY count(*) OVER (PARTITION BY chunk, item) >= need
),
steps AS (
    SELECT chunk, basket, a.item, b.item AS next_item
    FROM contents a JOIN contents b USING (chunk, basket, need) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY chunk, a.item, b.item) >= need
),
occurrences(chunk, basket, item, need, items) AS (
    SELECT chunk, basket, item, need, [item] FROM contents
    UNION ALL
    SELECT chunk, basket, next_item, need, list_append(items, next_item)
    FROM occurrences JOIN steps USING (chunk, basket, item)
    QUALIFY count(*) OVER (PARTITION BY chunk, items, next_item) >= need
),
frequent AS (SELECT chunk, items, count(*) AS support FROM occurrences GROUP BY ALL)"""


_BUSINESS_SETS_CTES = frequent_sets("SELECT 0, user_id, business_id, 10 FROM visited")

DISTINCT_VISITS = (
    f"WITH {CLEAN_VISITS} SELECT *, count(*) AS n_rows FROM clean_visits GROUP BY ALL"
)

VISIT_BASKETS = f"""
WITH {CLEAN_VISITS}
SELECT 'user' AS kind, user_id AS basket_id, list(business_id ORDER BY business_id) AS members,
       count(*) AS n_members
FROM visited GROUP BY user_id
UNION ALL
SELECT 'business', business_id, list(user_id ORDER BY user_id), count(*)
FROM visited GROUP BY business_id
"""

ACTIVE_USER_BASKETS = f"""
WITH {CLEAN_VISITS}
SELECT user_id, count(*) AS n_rows, list_sort(list(DISTINCT business_id)) AS business_ids
FROM clean_visits GROUP BY user_id HAVING n_rows > 12
"""

BUSINESS_OVERLAP = f"""
WITH {CLEAN_VISITS}
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS n_shared
FROM visited a JOIN visited b USING (user_id) WHERE a.business_id < b.business_id GROUP BY ALL
"""

TOP_PAIRS_BY_CITY = f"""
WITH {CURRENT_LISTINGS}
SELECT a.city,
       row_number() OVER (
           PARTITION BY a.city ORDER BY n_shared DESC, business_id_1, business_id_2
       )::INT AS place,
       business_id_1, business_id_2, n_shared
FROM ({BUSINESS_OVERLAP})
JOIN listings a ON a.business_id = business_id_1
JOIN listings b ON b.business_id = business_id_2 AND b.city = a.city
QUALIFY place <= 3
"""

FREQUENT_BUSINESS_SETS_REPORT = f"""
WITH RECURSIVE {CLEAN_VISITS}, {_BUSINESS_SETS_CTES}
SELECT items AS business_ids, len(items)::INT AS set_size, support FROM frequent
"""

TWO_PASS_BUSINESS_SETS = FREQUENT_BUSINESS_SETS_REPORT

FREQUENT_USER_SETS_REPORT = f"""
WITH RECURSIVE {CLEAN_VISITS}, {frequent_sets("SELECT 0, business_id, user_id, 8 FROM visited")}
SELECT items AS user_ids, len(items)::INT AS set_size, support FROM frequent
"""

ACTIVE_USER_ITEMSETS_REPORT = f"""
WITH RECURSIVE active AS ({ACTIVE_USER_BASKETS}),
{frequent_sets("SELECT 0, user_id, unnest(business_ids), 5 FROM active")}
SELECT items AS business_ids, len(items)::INT AS set_size, support FROM frequent
"""

CHUNK_CANDIDATE_ITEMSETS = f"""
WITH RECURSIVE {CLEAN_VISITS},
chunks AS (
    SELECT user_id, regexp_extract_all(hex(user_id), '..') AS bytes,
           coalesce(list_sum([('0x' || byte)::INT FOR byte IN bytes]), 0) % 2 AS chunk
    FROM (SELECT DISTINCT user_id FROM visited)
),
needs AS (SELECT *, 10 * count(*) OVER (PARTITION BY chunk) / count(*) OVER () AS need FROM chunks),
{frequent_sets("SELECT chunk, user_id, business_id, need FROM visited JOIN needs USING (user_id)")}
SELECT items AS business_ids, len(items)::INT AS set_size, count(*)::INT AS n_chunks
FROM frequent GROUP BY items
"""

BUNDLE_SUPPORT = f"""
WITH {CLEAN_VISITS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY bundle_id)::INT AS set_size
    FROM (SELECT DISTINCT bundle_id, unnest(business_ids) AS business_id FROM bundles)
    WHERE business_id IS NOT NULL
)
SELECT bundle_id, set_size, count(*) AS support
FROM (
    SELECT bundle_id, set_size, user_id FROM members JOIN visited USING (business_id)
    GROUP BY bundle_id, set_size, user_id HAVING count(*) = set_size
)
GROUP BY ALL
"""

_SPLITS_CTE = """
splits AS (
    SELECT item, [other FOR other IN items IF other <> item] AS rest, support
    FROM (SELECT *, unnest(items) AS item FROM frequent)
)"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {CLEAN_VISITS}, {_BUSINESS_SETS_CTES}, {_SPLITS_CTE}
SELECT items AS business_ids, f.support, count(s.item) = 0 AS is_maximal
FROM frequent f LEFT JOIN splits s ON s.rest = f.items
GROUP BY items, f.support HAVING coalesce(max(s.support), 0) < f.support
"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {CLEAN_VISITS}, {_BUSINESS_SETS_CTES}, {_SPLITS_CTE}
SELECT rest AS antecedent, item AS consequent, s.support, s.support / a.support AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM visited) / c.support AS lift
FROM splits s JOIN frequent a ON a.items = rest JOIN frequent c ON c.items = [item]
WHERE confidence >= 0.5
"""

BASKET_RECOMMENDATIONS = f"""
SELECT basket_id AS user_id, consequent AS business_id, count(*) AS n_rules,
       max(confidence) AS confidence
FROM ({VISIT_BASKETS}), ({ASSOCIATION_RULES})
WHERE kind = 'user' AND list_has_all(members, antecedent) AND NOT list_contains(members, consequent)
GROUP BY ALL
"""

VISIT_BASKET_PAGES = f"""
SELECT kind, basket_id, page_no, members[100 * page_no - 99 : 100 * page_no] AS members, n_members
FROM (
    SELECT *, unnest(generate_series(1, (n_members + 99) // 100)) AS page_no FROM ({VISIT_BASKETS})
)
"""

FREQUENT_REVIEW_SEQUENCES = """
WITH RECURSIVE firsts AS (
    SELECT user_id, business_id, min(reviewed_at) AS time FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND reviewed_at IS NOT NULL GROUP BY ALL
),
followed AS (
    SELECT [business_id] AS business_ids, user_id, time,
           count(*) OVER (PARTITION BY business_id) AS support, 0::BIGINT AS support_before
    FROM firsts QUALIFY support >= 10
    UNION ALL
    SELECT list_append(business_ids, business_id), user_id, firsts.time,
           count(*) OVER (PARTITION BY business_ids, business_id) AS n, support
    FROM followed JOIN firsts USING (user_id) WHERE firsts.time > followed.time QUALIFY n >= 10
)
SELECT DISTINCT business_ids, len(business_ids)::INT AS n_steps, support,
       support / support_before AS confidence
FROM followed WHERE len(business_ids) > 1
"""
