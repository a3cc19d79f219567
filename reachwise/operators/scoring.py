"""Metrics for evaluating centers against a DataFrame of points.

The *objective* of a set of centers is the (z+1)-th largest distance from a point to its nearest
center: the radius that covers all points except the z outliers. Tied distances count separately.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from reachwise.errors import require_at_least
from reachwise.frames import null_safe_join, create_local_dataframe
from reachwise.operators.nearest import (
    nearest_center,
    nearest_in_each_set,
    top_distances_reducer,
    weight_totals_reducer,
)
from reachwise.operators.ranking import top_n_per_group, get_values_at_ranks
from reachwise.points import with_unit_weight
from reachwise.scratch import cached, checkpoint
from reachwise.settings import get_limits


def farthest_points(assigned: DataFrame, z: int, by: Sequence[str] = ()) -> DataFrame:
    """Rank each group's z+1 farthest points and flag the z outliers, breaking ties by lowest id."""
    require_at_least(0, z=z)
    ranked = top_n_per_group(assigned, z + 1, "point_id", highest="distance", by=by)
    return ranked.where(col("distance").isNotNull()).withColumn(
        "is_outlier", col("place") <= z
    )


def find_farthest_inlier(assigned: DataFrame, z: int) -> Row | None:
    """Return the point that determines the objective, or ``None`` if there are at most z points."""
    require_at_least(0, z=z)
    if z >= get_limits(assigned.sparkSession).top_rows:
        # Only the points tied at the objective need ranking, not all the outliers.
        radius = lit(objective(assigned, z))
        z -= assigned.where(col("distance") > radius).count()
        assigned = assigned.where(col("distance") == radius)
    return farthest_points(assigned, z).where(~col("is_outlier")).first()


def objective(assigned: DataFrame, z: int) -> float | None:
    """Return the (z+1)-th largest ``distance``, or ``None`` if there are at most z points."""
    if z >= get_limits(assigned.sparkSession).top_rows:
        return get_values_at_ranks(assigned, "distance", [z + 1]).get(z + 1)
    inlier = find_farthest_inlier(assigned.select("point_id", "distance"), z)
    return inlier and inlier.distance


def is_beyond_inlier(inlier: Row | None) -> Column:
    """Return a predicate matching outliers: the points ranked ahead of the farthest inlier."""
    if inlier is None:
        return lit(True)
    distance = col("distance")
    has_lower_id = col("point_id") < inlier.point_id
    return (distance > inlier.distance) | ((distance == inlier.distance) & has_lower_id)


def flag_outliers(assigned: DataFrame, z: int) -> DataFrame:
    """Add ``is_outlier``, true for exactly the z farthest points, without a shuffle."""
    inlier = find_farthest_inlier(assigned.select("point_id", "distance"), z)
    return assigned.withColumn("is_outlier", is_beyond_inlier(inlier))


def compute_group_objectives(
    assigned: DataFrame, z: int, by: Sequence[str]
) -> DataFrame:
    """Return the ``objective`` of every group with more than z points."""
    ranked = farthest_points(assigned.select(*by, "point_id", "distance"), z, by)
    return ranked.where(~col("is_outlier")).select(
        *by, col("distance").alias("objective")
    )


def compute_center_set_objectives(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str],
    center_id: str,
    z: int,
) -> DataFrame:
    """Return ``num_centers`` and ``objective`` (null if at most z points) for each center set."""
    points = points.select("point_id", "coords")
    assigned = nearest_in_each_set(
        points, centers, set_keys, center_id, top_distances_reducer(z + 1)
    )
    center_counts = centers.groupBy(*set_keys).agg(
        count("*").cast("int").alias("num_centers")
    )
    return null_safe_join(
        center_counts, compute_group_objectives(assigned, z, set_keys), set_keys, "left"
    )


def compute_weighted_objectives(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str],
    center_id: str,
    z: int,
) -> DataFrame:
    """Return, per set, the smallest radius that leaves at most weight z uncovered, and that weight.

    Every positive weight is at least 1, so only the z+1 farthest points need to be considered.
    """
    weighted_points = points.where(col("weight") > 0).select(
        "point_id", "coords", "weight"
    )
    assigned = nearest_in_each_set(
        weighted_points, centers, set_keys, center_id, top_distances_reducer(z + 1)
    )
    distance_window = Window.partitionBy(*set_keys).orderBy(desc("distance"))
    objectives = (
        farthest_points(assigned, z, set_keys)
        .groupBy(*set_keys, "distance")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "outlier_weight", F.sum("weight").over(distance_window) - col("weight")
        )
        .where(
            (col("outlier_weight") <= z) & (col("outlier_weight") + col("weight") > z)
        )
        .select(*set_keys, col("distance").alias("objective"), "outlier_weight")
    )
    return null_safe_join(
        centers.select(*set_keys).distinct(), objectives, set_keys, "left"
    )


def compute_objective_by_budget(
    assigned: DataFrame, budgets: Mapping[str, int | Fraction]
) -> DataFrame:
    """Return the exact objective per named outlier budget: a count or a fraction of all points."""
    with cached(assigned.select("distance")) as distances:
        num_points = distances.count()
        outlier_counts = {
            name: (
                math.floor(budget * num_points)
                if isinstance(budget, Fraction)
                else budget
            )
            for name, budget in budgets.items()
        }
        require_at_least(0, **outlier_counts)
        distance_by_rank = get_values_at_ranks(
            distances, "distance", [z + 1 for z in outlier_counts.values()]
        )
    rows = [
        {"budget": name, "z": z, "objective": distance_by_rank.get(z + 1)}
        for name, z in outlier_counts.items()
    ]
    return create_local_dataframe(
        assigned.sparkSession, rows, "budget string, z bigint, objective double"
    )


def estimate_objectives(
    assigned: DataFrame,
    set_keys: Sequence[str],
    per_milles: Sequence[int],
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate each set's objective at the given outlier rates, in thousandths of the points.

    Uses a single pass, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = [1 - per_mille / 1000 for per_mille in per_milles]
    summaries = assigned.groupBy(*set_keys).agg(
        count("*").alias("n"),
        percentile_approx("distance", quantiles, accuracy).alias("found"),
    )
    per_mille = get(lit(list(per_milles)), col("position"))
    return summaries.select(
        *set_keys, "n", posexplode("found").alias("position", "objective_estimate")
    ).select(
        *set_keys,
        per_mille.alias("per_mille"),
        call_function("div", col("n") * per_mille, lit(1000)).alias("z"),
        "objective_estimate",
    )


def compute_center_weights(
    points: DataFrame,
    centers: DataFrame,
    center_id: str = "center_id",
    set_keys: Sequence[str] = (),
) -> DataFrame:
    """Count the points assigned to each center in each set; centers with no points get 0."""
    points = with_unit_weight(points.select("point_id", "coords"))
    keys = [center_id, *set_keys]
    if set_keys:
        assigned = nearest_in_each_set(
            points, centers, set_keys, center_id, weight_totals_reducer(center_id)
        )
    else:
        assigned = nearest_center(points, centers, center_id)
    totals = assigned.groupBy(*keys).agg(F.sum("weight").alias("weight"))
    return null_safe_join(centers.select(*keys), totals, keys, "left").fillna(
        0, ["weight"]
    )


def find_uncovered_points(
    points: DataFrame, centers: DataFrame, radius: float, center_id: str = "center_id"
) -> DataFrame:
    """Return the points farther than ``radius`` from every center, with their nearest center."""
    distance = coalesce("distance", lit(math.inf))
    return nearest_center(points, centers, center_id).where(distance > radius)


def uncovered_weight(
    points: DataFrame,
    centers: DataFrame,
    set_keys: Sequence[str],
    center_id: str,
    radii: Sequence[float],
    z: int,
) -> DataFrame:
    """Return the uncovered weight for each center set and radius, and whether it is at most z."""
    points = points.select("point_id", "coords", col("weight").cast("long"))
    uncovered_sums = [
        F.sum(when(col("distance") > radius, col("weight"))) for radius in radii
    ]
    assigned = nearest_in_each_set(
        points, centers, set_keys, center_id, weight_totals_reducer(center_id, radii)
    )
    totals = assigned.groupBy(*set_keys).agg(array(*uncovered_sums).alias("outside"))
    weight = coalesce(get("outside", col("position")), lit(0))
    return (
        null_safe_join(centers.select(*set_keys).distinct(), totals, set_keys, "left")
        .select(
            "*", posexplode(lit(list(map(float, radii)))).alias("position", "radius")
        )
        .select(
            *set_keys,
            "radius",
            weight.alias("uncovered_weight"),
            (weight <= z).alias("feasible"),
        )
    )


def compute_removal_impact(
    points: DataFrame, centers: DataFrame, center_id: str, z: int
) -> DataFrame:
    """Return, for each center, the reassigned point count and the objective if it were removed.

    Removing a center only affects its own points, which move to their second-nearest center. The
    new outliers are therefore among the z+1 farthest reassigned points and the z+1 farthest
    overall, which avoids rescoring all points for every center.
    """
    points = points.select("point_id", "coords")
    center_ids = centers.select(center_id)
    assigned = nearest_center(points, centers, center_id, runner_up=True)
    farthest = checkpoint(
        farthest_points(assigned.select(center_id, "point_id", "distance"), z)
    )
    inlier = farthest.where(~col("is_outlier")).first()
    current_objective = lit(inlier and inlier.distance).cast("double")

    # Distances up to the current objective cannot increase it, so they do not need ranking.
    reassigned = assigned.where(col("runner_up") > current_objective).select(
        center_id, "point_id", col("runner_up").alias("distance")
    )
    outliers = farthest.where(col("distance") > current_objective)
    outlier_list = collect_list(
        struct(col(center_id).alias("owner"), "point_id", "distance")
    )
    unaffected = center_ids.select(
        center_id, inline(outliers.agg(outlier_list).scalar())
    )
    unaffected = unaffected.where(col("owner") != col(center_id)).drop("owner")
    new_objectives = compute_group_objectives(
        reassigned.unionByName(unaffected), z, [center_id]
    )
    return (
        center_ids.join(assigned.groupBy(center_id).count(), center_id, "left")
        .join(new_objectives, center_id, "left")
        .select(
            center_id,
            coalesce("count", lit(0)).alias("moved_points"),
            coalesce("objective", current_objective).alias("objective_without"),
            current_objective.alias("objective_with"),
        )
    )
