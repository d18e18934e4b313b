"""Common table expressions (CTEs) shared by the DuckDB queries."""

CLEAN_VISITS = """
clean_visits AS (
    SELECT user_id, business_id FROM visits
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
      AND NOT (user_id = 'user_id' AND business_id = 'business_id')
),
visited AS (SELECT DISTINCT user_id, business_id FROM clean_visits)"""

CLEAN_RATINGS = """
clean_ratings AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
standing AS (
    SELECT user_id, business_id, arg_max(stars, line_no) AS stars FROM clean_ratings GROUP BY ALL
)"""

CURRENT_LISTINGS = """
listings AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
)"""

CLEAN_ARRIVALS = """
clean_arrivals AS (
    SELECT *,
           row_number() OVER (ORDER BY received_at, seq) AS arrival_no,
           (floor(epoch_us(received_at) / 1e7)::BIGINT + 1) * 10 AS interval_end
    FROM arrivals WHERE user_id <> ''
)"""


def json_field(name: str, sql_type: str) -> str:
    """Return SQL that extracts a top-level field from the JSON column `doc` as `sql_type`.

    The expression is NULL if the field's JSON type is incompatible with `sql_type`.
    """
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return (
        f"CASE WHEN json_type(doc, '$.{name}') IN ({json_types[sql_type]}) "
        f"THEN TRY_CAST(json_extract_string(doc, '$.{name}') AS {sql_type}) END"
    )


def json_objects(table: str) -> str:
    """Return a subquery that adds `doc` to `table`: the line if it is a JSON object, else NULL."""
    return f"""(
        SELECT * EXCLUDE (parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
        FROM (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS parsed FROM {table})
    )"""


PARSED_REVIEWS = f"""
parsed_reviews AS (
    SELECT *,
           {json_field("review_id", "BIGINT")} AS review_id,
           {json_field("user_id", "VARCHAR")} AS user_id,
           {json_field("business_id", "VARCHAR")} AS business_id,
           {json_field("stars", "DOUBLE")} AS stars,
           {json_field("date", "VARCHAR")} AS date_text,
           {json_field("text", "VARCHAR")} AS review_text
    FROM {json_objects("review_lines")}
)"""

PARSED_BUSINESSES = f"""
parsed_businesses AS (
    SELECT *,
           {json_field("business_id", "VARCHAR")} AS business_id,
           {json_field("name", "VARCHAR")} AS business_name,
           {json_field("city", "VARCHAR")} AS city,
           {json_field("stars", "DOUBLE")} AS stars,
           {json_field("review_count", "BIGINT")} AS review_count
    FROM {json_objects("business_lines")}
)"""

PARSED_RATINGS = r"""
parsed_ratings AS (
    SELECT line_no,
           regexp_replace(raw_line, '\r$', '') AS line,
           string_split(line, ',') AS parts,
           parts[1] AS user_id,
           parts[2] AS business_id,
           TRY_CAST(regexp_extract(parts[3], '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS stars,
           CASE WHEN coalesce(line, '') = '' THEN 'blank'
                WHEN line = 'user_id,business_id,stars' THEN 'header'
                WHEN len(parts) < 3 THEN 'malformed'
                WHEN user_id = '' OR business_id = '' THEN 'missing_id'
                WHEN stars BETWEEN 1 AND 5 THEN 'ok'
                ELSE 'bad_stars' END AS status
    FROM rating_lines
)"""
