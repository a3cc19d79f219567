"""DuckDB reference SQL for cross-checking the non-iterative clustering steps."""

from reachwise.queries.coverage_sql import distance, valid_points_sql

SHARD_POINTS = f"""
SELECT (point_id % 16)::INT AS shard, count(*) AS num_points,
       min(point_id) AS first_point_id, max(point_id) AS last_point_id
FROM ({valid_points_sql("sensor_points", 7)}) GROUP BY shard"""

COLLAPSE_REPEATED_POINTS = f"""
SELECT min(point_id) AS point_id, coords[1] AS x1, coords[2] AS x2, count(*) AS weight
FROM ({valid_points_sql("pickups", 2)}) GROUP BY x1, x2"""


def _half_min_distance_sql(table: str) -> str:
    return f"""
    WITH head AS (
        SELECT * FROM {table}
        QUALIFY row_number() OVER (PARTITION BY fleet_id ORDER BY point_id) <= 14
    )
    SELECT a.fleet_id, coalesce(min({distance("a", "b")}) / 2, 0) AS guess
    FROM head a LEFT JOIN head b ON a.fleet_id = b.fleet_id AND a.point_id < b.point_id
    GROUP BY a.fleet_id"""


INITIAL_RADIUS = f"""
WITH points AS ({valid_points_sql("pickups", 2)} AND fleet_id IS NOT NULL),
positions AS (SELECT fleet_id, coords, min(point_id) AS point_id FROM points GROUP BY ALL)
SELECT fleet_id, of_points.guess AS initial_guess, of_positions.guess AS distinct_guess
FROM ({_half_min_distance_sql("points")}) of_points
JOIN ({_half_min_distance_sql("positions")}) of_positions USING (fleet_id)"""
