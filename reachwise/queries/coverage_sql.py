"""The distance queries stated in DuckDB SQL, as a cross-check for small tables.

These compare every pair of rows, which is what the operators exist to avoid.
"""


def valid_points_sql(table: str, dimension: int) -> str:
    """Return SQL for the rows of a table whose ``coords`` are ``dimension`` finite numbers."""
    finite = "len([x FOR x IN coords IF isfinite(x)])"
    return f"SELECT * FROM {table} WHERE len(coords) = {dimension} AND {finite} = {dimension}"


def distance(a: str, b: str) -> str:
    """Return SQL for the distance between the two-dimensional ``coords`` of two table aliases."""
    gaps = [f"({a}.coords[{axis}] - {b}.coords[{axis}])" for axis in (1, 2)]
    return f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)})"


def _nearest_depot_sql(table: str) -> str:
    return f"""
    SELECT p.*, plan_no, depot_id, {distance("p", "d")} AS distance FROM {table} p, depots d
    QUALIFY row_number() OVER (PARTITION BY point_id, plan_no ORDER BY distance, depot_id) = 1"""


POINTS = f"""
points AS ({valid_points_sql("pickups", 2)}),
site_positions AS ({valid_points_sql("demand_sites", 2)}),
sites AS (SELECT * FROM site_positions WHERE weight >= 0),
plans AS (SELECT plan_no, count(*)::INT AS num_centers FROM depots GROUP BY plan_no),
assigned_sites AS ({_nearest_depot_sql("sites")}),
assigned AS ({_nearest_depot_sql("points")}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY plan_no ORDER BY distance DESC, point_id) AS place
    FROM assigned
)"""

EUCLIDEAN_DISTANCE = f"""
WITH widened AS (SELECT vec_id, label, embedding::DOUBLE[] AS coords FROM embeddings),
vectors AS ({valid_points_sql("widened", 64)}),
centers AS (
    SELECT * FROM vectors WHERE label IS NOT NULL
    QUALIFY vec_id = min(vec_id) OVER (PARTITION BY label)
)
SELECT vec_id, center_id, sqrt(list_reduce([x * x FOR x IN gaps], lambda a, b: a + b)) AS distance
FROM (
    SELECT v.vec_id, c.vec_id AS center_id,
           [v.coords[axis] - c.coords[axis] FOR axis IN range(1, 65)] AS gaps
    FROM vectors v, centers c
)"""

NEAREST_CENTER = f"""
WITH {POINTS} SELECT point_id, depot_id, distance FROM assigned WHERE plan_no = 1"""

NEAREST_SITE_JOIN = f"""
WITH {POINTS},
best AS (
    SELECT p.point_id, min({{'distance': {distance("p", "s")}, 'site_id': s.point_id}}) AS site
    FROM points p, site_positions s GROUP BY p.point_id
)
SELECT point_id, site.site_id, site.distance FROM best"""

CENTER_WEIGHTS = f"""
WITH {POINTS}
SELECT depot_id, depots.plan_no, count(point_id) AS weight
FROM depots LEFT JOIN assigned USING (depot_id) GROUP BY ALL"""

FARTHEST_POINTS = f"""
WITH {POINTS}
SELECT place::INT AS place, point_id, distance, place <= 100 AS is_outlier
FROM ranked WHERE plan_no = 1 AND place <= 101"""

KCENTER_OBJECTIVE = f"""
WITH {POINTS}
SELECT plan_no, num_centers, distance AS objective
FROM plans LEFT JOIN (SELECT * FROM ranked WHERE place = 101) USING (plan_no)"""

WEIGHTED_OBJECTIVE = f"""
WITH {POINTS},
running AS (
    SELECT *, sum(weight) OVER (PARTITION BY plan_no ORDER BY distance DESC) AS weight_so_far
    FROM assigned_sites
),
radii AS (SELECT plan_no, max(distance) AS objective FROM running WHERE weight_so_far > 100
          GROUP BY plan_no),
found AS (
    SELECT plan_no, objective,
           sum(CASE WHEN distance > objective THEN weight ELSE 0 END)::BIGINT AS outlier_weight
    FROM radii JOIN assigned_sites USING (plan_no) GROUP BY ALL
)
SELECT plan_no, objective, outlier_weight FROM plans LEFT JOIN found USING (plan_no)"""

OBJECTIVE_BY_OUTLIER_BUDGET = f"""
WITH {POINTS},
budgets AS (
    SELECT unnest(['0', '1', '3', '100', '200', '300', '0.1%', '1%', '10%']) AS budget,
           unnest([0, 1, 3, 100, 200, 300, n // 1000, n // 100, n // 10]) AS z
    FROM (SELECT count(*) AS n FROM points)
)
SELECT budget, z, distance AS objective
FROM budgets LEFT JOIN ranked ON plan_no = 1 AND place = z + 1"""

UNCOVERED_POINTS = f"""
WITH {POINTS}
SELECT point_id, coords[1] AS x1, coords[2] AS x2, weight
FROM assigned_sites WHERE plan_no = 2 AND distance > 0.25"""

UNCOVERED_WEIGHT = f"""
WITH {POINTS}, radii AS (SELECT unnest([0.125, 0.25, 0.5, 1, 2, 4, 8])::DOUBLE AS radius)
SELECT plans.plan_no, radius, coalesce(sum(weight), 0)::BIGINT AS uncovered_weight,
       uncovered_weight <= 100 AS feasible
FROM plans JOIN radii ON true
LEFT JOIN assigned_sites s ON s.plan_no = plans.plan_no AND distance > radius
GROUP BY plans.plan_no, radius"""

CENTER_REMOVAL_IMPACT = f"""
WITH {POINTS},
centers AS (SELECT * FROM depots WHERE plan_no = 1),
reassigned AS (
    SELECT dropped.depot_id, point_id, min({distance("p", "kept")}) AS distance
    FROM points p, centers dropped, centers kept WHERE kept.depot_id <> dropped.depot_id
    GROUP BY ALL
),
raised AS (
    SELECT * FROM reassigned
    QUALIFY row_number() OVER (PARTITION BY depot_id ORDER BY distance DESC) = 101
)
SELECT depot_id, (SELECT count(*) FROM assigned a WHERE a.depot_id = c.depot_id) AS moved_points,
       distance AS objective_without,
       (SELECT distance FROM ranked WHERE plan_no = 1 AND place = 101) AS objective_with
FROM centers c LEFT JOIN raised USING (depot_id)"""

BALL_WEIGHTS = f"""
WITH {POINTS}
SELECT a.point_id, sum(b.weight)::BIGINT AS ball_weight
FROM sites a JOIN sites b ON {distance("a", "b")} <= 0.00625 GROUP BY a.point_id"""

DEPOT_BALL_WEIGHTS = f"""
WITH {POINTS}
SELECT depot_id, count(point_id) AS num_sites, coalesce(sum(weight), 0)::BIGINT AS ball_weight
FROM depots d LEFT JOIN sites s ON {distance("d", "s")} <= 0.25 GROUP BY depot_id"""

HEAVIEST_BALL = f"""
WITH {POINTS}
SELECT s.point_id, count(p.point_id) AS ball_weight
FROM site_positions s LEFT JOIN points p ON {distance("s", "p")} <= 0.00625
GROUP BY s.point_id ORDER BY ball_weight DESC, s.point_id LIMIT 1"""

SPARSE_POINTS = f"""
WITH {POINTS}
SELECT a.point_id, count(*) AS ball_count
FROM points a JOIN points b
  ON b.coords[1] BETWEEN a.coords[1] - 0.02 AND a.coords[1] + 0.02
WHERE {distance("a", "b")} <= 0.01875
GROUP BY a.point_id HAVING ball_count <= 5"""
