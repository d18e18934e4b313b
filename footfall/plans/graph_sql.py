"""DuckDB SQL references for the graph queries that need at most one BFS from every user."""

from footfall.plans.inputs_sql import CLEAN_VISITS, CURRENT_LISTINGS

COVISIT_EDGES = f"""
WITH {CLEAN_VISITS}
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared
FROM visited a JOIN visited b USING (business_id) WHERE a.user_id < b.user_id
GROUP BY ALL HAVING n_shared >= 7
"""

_GRAPH_CTES = f"""
links AS ({COVISIT_EDGES}),
arcs(tail, head) AS (SELECT user_a, user_b FROM links UNION ALL SELECT user_b, user_a FROM links),
degrees AS (SELECT tail AS user_id, count(*) AS degree FROM arcs GROUP BY tail)"""

_PATHS_CTE = """
paths(root, vertex, distance, n_paths) USING KEY (root, vertex) AS (
    SELECT user_id, user_id, 0, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT p.root, head, p.distance + 1, sum(p.n_paths)
    FROM paths p
    JOIN arcs ON tail = p.vertex
    ANTI JOIN recurring.paths known ON known.root = p.root AND known.vertex = head
    GROUP BY p.root, head, p.distance
)"""

# Per root and vertex, sum the fractions of the root's shortest paths that end at or pass through
# the vertex.
_LOADS_CTE = """
loads AS (
    SELECT a.root, a.vertex, a.distance, a.n_paths,
           sum(a.n_paths * b.n_paths / whole.n_paths) AS total
    FROM paths a
    JOIN paths b ON b.root = a.vertex
    JOIN paths whole ON whole.root = a.root AND whole.vertex = b.vertex
    WHERE whole.distance = a.distance + b.distance
    GROUP BY ALL
)"""

COVISIT_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PATHS_CTE}
SELECT user_id, min(root) AS component, count(*) AS n_members, degree
FROM degrees JOIN paths ON vertex = user_id GROUP BY ALL
"""

SHORTEST_PATH_COUNTS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PATHS_CTE}
SELECT root AS user_a, vertex AS user_b, distance, n_paths FROM paths WHERE root < vertex
"""

EDGE_BETWEENNESS_REPORT = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PATHS_CTE}, {_LOADS_CTE}
SELECT least(tail, head) AS user_a, greatest(tail, head) AS user_b,
       sum(far.total * near.n_paths / far.n_paths) / 2 AS betweenness
FROM arcs
JOIN paths near ON near.vertex = tail
JOIN loads far ON far.vertex = head AND far.root = near.root AND far.distance = near.distance + 1
GROUP BY ALL
"""

USER_BETWEENNESS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PATHS_CTE}, {_LOADS_CTE}
SELECT user_id, degree, sum(total - 1) / 2 AS betweenness
FROM degrees JOIN loads ON vertex = user_id WHERE root <> vertex GROUP BY ALL
"""

_HOME_CITY_CTES = """
favourites AS (
    SELECT user_id, city FROM visited JOIN listings USING (business_id) WHERE city IS NOT NULL
    GROUP BY user_id, city
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) = 1
),
homes AS (
    SELECT user_id, coalesce(city, '') AS city FROM degrees LEFT JOIN favourites USING (user_id)
)"""

CITY_MODULARITY = f"""
WITH {CLEAN_VISITS}, {CURRENT_LISTINGS}, {_GRAPH_CTES}, {_HOME_CITY_CTES}
SELECT a.city, count(DISTINCT tail) AS n_users,
       count(*) FILTER (a.city = b.city AND tail < head) AS inner_links, count(*) AS degree_sum,
       inner_links / (SELECT count(*) FROM links)
           - pow(degree_sum / (SELECT count(*) FROM arcs), 2) AS contribution
FROM arcs JOIN homes a ON a.user_id = tail JOIN homes b ON b.user_id = head
GROUP BY a.city
"""

GROUPING_REMAINING_SCORE = f"""
WITH {CLEAN_VISITS}, {CURRENT_LISTINGS}, {_GRAPH_CTES}, {_HOME_CITY_CTES},
members AS (
    SELECT a.user_id, a.city, count(*) FILTER (a.city = b.city) AS k,
           (SELECT count(*) FROM arcs) AS twice_m
    FROM arcs JOIN homes a ON a.user_id = tail JOIN homes b ON b.user_id = head
    GROUP BY a.user_id, a.city
)
SELECT a.city AS group_id, count(DISTINCT a.user_id) AS n_users, count(user_a) AS inner_links,
       coalesce(sum(((user_a IS NOT NULL)::INT - a.k * b.k / a.twice_m) / a.twice_m), 0)
           AS contribution
FROM members a
LEFT JOIN members b ON a.city = b.city AND a.user_id < b.user_id
LEFT JOIN links ON user_a = a.user_id AND user_b = b.user_id
GROUP BY a.city
"""

SHORTEST_PATHS_FROM_ROOTS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_PATHS_CTE},
roots AS (
    SELECT user_id AS root FROM degrees JOIN paths ON vertex = user_id GROUP BY user_id, degree
    QUALIFY row_number() OVER (PARTITION BY min(paths.root) ORDER BY degree DESC, user_id) <= 3
)
SELECT p.root, p.vertex AS user_id, p.distance, p.n_paths, min(near.vertex) AS parent
FROM paths p
SEMI JOIN roots USING (root)
JOIN arcs ON tail = p.vertex
LEFT JOIN paths near ON near.root = p.root AND near.vertex = head AND near.distance < p.distance
GROUP BY ALL
"""

FRIEND_SUGGESTIONS = f"""
WITH {_GRAPH_CTES},
scored AS (
    SELECT a.head AS user_id, b.head AS suggested_id, count(*) AS n_common,
           sum(1 / ln(degree)) AS score
    FROM arcs a
    JOIN arcs b ON a.tail = b.tail AND a.head <> b.head
    JOIN degrees ON user_id = a.tail
    ANTI JOIN arcs linked ON linked.tail = a.head AND linked.head = b.head
    GROUP BY a.head, b.head
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, suggested_id)::INT
           AS place,
       suggested_id, n_common, score
FROM scored QUALIFY place <= 5
"""
