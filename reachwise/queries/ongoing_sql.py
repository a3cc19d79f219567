"""DuckDB reference queries for the incremental and streaming jobs, run over the full input."""

from reachwise.queries.coverage_sql import POINTS
from reachwise.queries.files_sql import TRANSACTION_LINES
from reachwise.queries.retail_sql import PURCHASES

POPULARITY_INCREMENTAL_MERGE = f"""
WITH {PURCHASES},
arrivals AS (
    SELECT product_id, date_trunc('quarter', min(received_on))::DATE AS batch
    FROM purchases GROUP BY product_id, customer_id
)
SELECT product_id, count(*) AS popularity, min(batch) AS first_batch, max(batch) AS last_changed
FROM arrivals GROUP BY product_id"""

STREAM_TRANSACTIONS_INGEST = f"""
WITH {TRANSACTION_LINES}
SELECT file_name, count(*) FILTER (NOT is_bad) AS num_loaded, count(*) FILTER (is_bad) AS num_bad,
       coalesce(sum(quantity) FILTER (NOT is_bad), 0)::BIGINT AS total_quantity
FROM parsed GROUP BY file_name"""

STREAM_DISTINCT_PAIRS = f"""
WITH {PURCHASES}
SELECT product_id, customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM purchases GROUP BY ALL"""

STREAM_DAILY_POPULARITY = f"""
WITH {PURCHASES}
SELECT invoice_ts::DATE AS day, product_id, count(DISTINCT customer_id) AS popularity
FROM purchases WHERE received_on - invoice_ts::DATE <= 7 GROUP BY ALL"""

STREAM_CENTER_WEIGHTS = f"""
WITH {POINTS}
SELECT picked_ts::DATE AS day, depot_id, count(*) AS weight, max(distance) AS max_distance
FROM assigned WHERE plan_no = 1 AND picked_ts IS NOT NULL GROUP BY ALL"""

STREAM_UNCOVERED_ALERTS = f"""
WITH {POINTS}
SELECT point_id, fleet_id, depot_id, distance FROM assigned WHERE plan_no = 1 AND distance > 0.25"""

STREAM_OBJECTIVE = f"""
WITH {POINTS}
SELECT fleet_id, count(*) AS n, list(distance ORDER BY distance DESC)[101] AS objective
FROM assigned WHERE plan_no = 1 AND fleet_id IS NOT NULL GROUP BY fleet_id"""
