"""DuckDB reference queries used to cross-check the retail queries."""

PURCHASES = """
purchases AS (
    SELECT * FROM invoice_lines
    WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL
),
pairs AS (SELECT DISTINCT product_id, customer_id FROM purchases),
popular AS (SELECT product_id, count(*) AS popularity FROM pairs GROUP BY product_id)"""

ROW_COUNT = "SELECT count(*) AS num_rows FROM invoice_lines"

POSITIVE_QUANTITY_FILTER = "SELECT * FROM invoice_lines WHERE quantity > 0"

COUNTRY_FILTER = "SELECT * FROM invoice_lines WHERE country = 'Velmora'"

PRODUCT_CUSTOMER_PROJECTION = (
    f"WITH {PURCHASES} SELECT product_id, customer_id FROM purchases"
)

COUNTRY_PURCHASES = f"{PRODUCT_CUSTOMER_PROJECTION} WHERE country = 'Velmora'"

DISTINCT_PAIRS = f"WITH {PURCHASES} SELECT * FROM pairs"

PAIR_COUNT = f"WITH {PURCHASES} SELECT count(*) AS num_pairs FROM pairs"

ROW_AND_PAIR_COUNTS = """
WITH marked AS (
    SELECT *, quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AS bought
    FROM invoice_lines
)
SELECT grouping(country) = 1 AS is_total, country, count(*) AS num_rows,
       count(*) FILTER (bought) AS num_purchases,
       count(DISTINCT (product_id, customer_id)) FILTER (bought) AS num_pairs
FROM marked GROUP BY ROLLUP (country)"""

POPULARITY = f"WITH {PURCHASES} SELECT * FROM popular"

POPULARITY_LISTING = f"{POPULARITY} ORDER BY product_id"

TOP_PRODUCTS = f"""
WITH {PURCHASES}
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS place, *
FROM popular QUALIFY place <= 5"""

POPULARITY_REPORT = f"""
SELECT product_id, 'Product ' || product_id || ' Popularity ' || popularity || '; ' AS entry
FROM ({TOP_PRODUCTS})"""

POPULARITY_BY_COUNTRY = f"""
WITH {PURCHASES}
SELECT country, product_id, count(DISTINCT customer_id) AS popularity,
       row_number() OVER (PARTITION BY country ORDER BY product_id) AS place
FROM purchases WHERE country IS NOT NULL GROUP BY country, product_id"""

TOP_PRODUCTS_PER_COUNTRY = f"""
WITH {PURCHASES},
products AS (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases GROUP BY ALL
),
countries AS (SELECT country, count(DISTINCT customer_id) AS buyers FROM purchases GROUP BY ALL)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::INT AS place,
       product_id, popularity, popularity / buyers AS buyer_share
FROM products JOIN countries USING (country) QUALIFY place <= 5"""

WAREHOUSE_TOP_PRODUCTS = """
WITH products AS (
    SELECT n_name AS country, l_partkey::VARCHAR AS product_id,
           count(DISTINCT o_custkey) AS popularity
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    WHERE l_quantity > 0 AND NOT isnan(l_quantity) AND l_partkey IS NOT NULL
      AND l_returnflag IS DISTINCT FROM 'R'
    GROUP BY ALL
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::INT AS place,
       product_id, popularity
FROM products QUALIFY place <= 5"""

MONTHLY_TOP_PRODUCTS = f"""
WITH {PURCHASES},
monthly AS (
    SELECT date_trunc('month', invoice_ts)::DATE AS month, product_id,
           count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY popularity DESC, product_id) AS place
    FROM monthly
)
SELECT this.month, this.place::INT AS place, this.product_id, this.popularity,
       earlier.place AS previous_place
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.product_id = this.product_id AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 5"""

POPULARITY_GROWTH = f"""
WITH {PURCHASES},
firsts AS (
    SELECT product_id, date_trunc('month', min(invoice_ts))::DATE AS month
    FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY product_id, customer_id
)
SELECT product_id, month, count(*) AS new_buyers,
       sum(count(*)) OVER (PARTITION BY product_id ORDER BY month)::BIGINT AS popularity
FROM firsts GROUP BY product_id, month"""

ROLLING_POPULARITY = f"""
WITH {PURCHASES},
weekly AS (
    SELECT DISTINCT product_id, customer_id, date_trunc('week', invoice_ts)::DATE AS week
    FROM purchases WHERE invoice_ts IS NOT NULL
)
SELECT w.product_id, w.week,
       count(DISTINCT customer_id) FILTER (b.week = w.week) AS week_popularity,
       count(DISTINCT customer_id) AS window_popularity
FROM (SELECT DISTINCT product_id, week FROM weekly) w
JOIN weekly b ON b.product_id = w.product_id AND b.week BETWEEN w.week - 21 AND w.week
GROUP BY ALL"""

NET_POPULARITY = """
WITH balances AS (
    SELECT product_id, bool_or(quantity > 0) AS bought, sum(quantity) AS net
    FROM invoice_lines
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL
    GROUP BY product_id, customer_id
)
SELECT product_id, count(*) FILTER (bought) AS popularity,
       count(*) FILTER (net > 0) AS net_popularity
FROM balances GROUP BY product_id HAVING bool_or(bought)"""

BASKET_PAIR_POPULARITY = f"""
WITH {PURCHASES},
items AS (SELECT DISTINCT customer_id, transaction_id, product_id FROM purchases)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(DISTINCT customer_id) AS popularity, count(*) AS num_baskets
FROM items a JOIN items b USING (customer_id, transaction_id)
WHERE a.product_id < b.product_id
GROUP BY ALL HAVING popularity >= 3"""

TOP_PRODUCT_OVERLAP = f"""
WITH {PURCHASES},
leaders AS (SELECT * FROM popular ORDER BY popularity DESC, product_id LIMIT 5),
compared AS (
    SELECT l.product_id, o.product_id AS other_product_id, count(*) AS shared_buyers,
           count(*) / (l.popularity + o.popularity - count(*)) AS jaccard
    FROM leaders l
    JOIN pairs a ON a.product_id = l.product_id
    JOIN pairs b ON b.customer_id = a.customer_id AND b.product_id <> a.product_id
    JOIN popular o ON o.product_id = b.product_id
    GROUP BY l.product_id, o.product_id, l.popularity, o.popularity
)
SELECT product_id, row_number() OVER by_overlap::INT AS place, other_product_id, shared_buyers,
       jaccard
FROM compared
WINDOW by_overlap AS (PARTITION BY product_id ORDER BY jaccard DESC, other_product_id)
QUALIFY place <= 10"""

POPULARITY_RECOMMENDATIONS = f"""
WITH {PURCHASES},
by_country AS (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases GROUP BY ALL
)
SELECT country, customer_id, product_id, popularity, row_number() OVER (
    PARTITION BY country, customer_id ORDER BY popularity DESC, product_id
)::INT AS place
FROM (SELECT DISTINCT country, customer_id FROM purchases)
JOIN by_country USING (country)
ANTI JOIN purchases USING (customer_id, product_id)
QUALIFY place <= 5"""
