"""DuckDB reference SQL for cross-checking the queries on raw text files."""

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

TRANSACTION_LINES = f"""
fields AS (SELECT file_name, line_no, string_split(line, ',') AS f FROM invoice_text),
typed AS (
    SELECT file_name, line_no, len(f) < 8 AS is_short,
           f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
           CASE WHEN regexp_full_match(f[4], '{_INTEGER}')
                THEN try_cast(f[4] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(f[5], '{_TIME}') AND f[5] >= '0001'
                THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_ts,
           CASE WHEN regexp_full_match(f[6], '{_DECIMAL}') AND isfinite(try_cast(f[6] AS DOUBLE))
                THEN try_cast(f[6] AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_full_match(f[7], '{_INTEGER}')
                THEN try_cast(f[7] AS BIGINT) END AS customer_id,
           f[8] AS country
    FROM fields
),
parsed AS (SELECT *, is_short OR quantity IS NULL AS is_bad FROM typed)"""


def _popularity_job_sql(country_predicate: str) -> str:
    return f"""
WITH {TRANSACTION_LINES},
screened AS (SELECT *, NOT is_bad AND quantity > 0 AND {country_predicate} AS counted FROM parsed),
popular AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity
    FROM screened WHERE counted AND customer_id IS NOT NULL GROUP BY product_id
)
SELECT *, (SELECT count(*) FROM screened) AS num_rows,
       (SELECT count(*) FROM screened WHERE is_bad OR counted AND customer_id IS NULL) AS num_bad,
       sum(popularity) OVER ()::BIGINT AS num_pairs
FROM popular"""


POPULARITY_TOP_JOB = f"""
SELECT product_id, row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS place,
       popularity, 'Product ' || product_id || ' Popularity ' || popularity || '; ' AS entry,
       num_rows, num_bad, num_pairs
FROM ({_popularity_job_sql("true")}) QUALIFY place <= 5"""

POPULARITY_LISTING_JOB = f"""
SELECT product_id, row_number() OVER (ORDER BY product_id) AS place,
       popularity, 'Product: ' || product_id || ' Popularity: ' || popularity || '; ' AS entry,
       num_rows, num_bad, num_pairs
FROM ({_popularity_job_sql("country = 'Velmora'")})"""

TRANSACTIONS_SCAN = f"""
WITH {TRANSACTION_LINES}
SELECT * EXCLUDE (line_no, is_short, is_bad) FROM parsed WHERE NOT is_bad"""

TRANSACTION_FILE_AUDIT = f"""
WITH {TRANSACTION_LINES}
SELECT file_name,
       CASE WHEN is_short THEN 'short_line' WHEN quantity IS NULL THEN 'bad_quantity'
            WHEN quantity <= 0 THEN 'not_positive' WHEN customer_id IS NULL THEN 'bad_customer'
            ELSE 'purchase' END AS verdict,
       count(*) AS num_lines, min(line_no) AS first_line_no
FROM parsed GROUP BY ALL"""

_POINT_LINES = f"""
tokenised AS (
    SELECT *, CASE WHEN rtrim(line, ',') = '' THEN [] ELSE string_split(rtrim(line, ','), ',') END
              AS tokens
    FROM lines
),
parsed AS (
    SELECT *, len(tokens)::INT AS dimension,
           [try_cast(token AS DOUBLE) FOR token IN tokens
            IF regexp_full_match(token, ' *{_DECIMAL} *')
               AND isfinite(try_cast(token AS DOUBLE))] AS x
    FROM tokenised
)"""

POINTS_SCAN = f"""
WITH lines AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS point_id, line FROM sensor_text
), {_POINT_LINES}
SELECT point_id, x[1] AS x1, x[2] AS x2, x[3] AS x3, x[4] AS x4, x[5] AS x5, x[6] AS x6, x[7] AS x7
FROM parsed WHERE dimension = 7 AND len(x) = 7"""

POINT_FILE_AUDIT = f"""
WITH lines AS (
    SELECT 'sensor_text' AS source, * FROM sensor_text
    UNION ALL SELECT 'location_text', * FROM location_text
), {_POINT_LINES}
SELECT source, file_name, dimension, count(*) AS num_lines,
       count(*) FILTER (dimension > 0 AND len(x) = dimension) AS num_numeric,
       min(line_no) AS first_line_no
FROM parsed GROUP BY ALL"""
