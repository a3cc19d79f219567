"""Point-to-center and point-to-point distance queries."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from reachwise.operators import balls, nearest, refine, scoring
from reachwise.points import (
    as_coords,
    axis_columns,
    filter_valid_points,
    with_unit_weight,
)
from reachwise.queries.inputs import (
    MAP_DIMENSION,
    ACTIVE_PLAN_NO,
    depots,
    read_pickups,
    read_site_positions,
    read_sites,
)
from reachwise.sources.tables import read_table

EMBEDDING_DIMENSION = 64
OUTLIERS = 100
DEPOT_RADIUS = 0.25
BLOCK_RADIUS = 0.00625
PLANS = ["plan_no"]


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from every embedding to the first embedding of each label."""
    embeddings = read_table(spark, folder, "embeddings").withColumnRenamed(
        "embedding", "coords"
    )
    vectors = filter_valid_points(embeddings, EMBEDDING_DIMENSION)
    by_label = vectors.where(col("label").isNotNull()).groupBy("label")
    first_coords = as_coords(min_by("coords", "vec_id"), EMBEDDING_DIMENSION)
    centers = by_label.agg(F.min("vec_id").alias("center_id"), first_coords)
    return nearest.distances_to_all(vectors, centers).select(
        "vec_id", "center_id", "distance"
    )


def nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every pickup to the nearest active depot."""
    points = read_pickups(spark, folder).select("point_id", "coords")
    centers = depots(spark, folder, ACTIVE_PLAN_NO)
    return nearest.nearest_center(points, centers, "depot_id").drop("coords")


def nearest_site_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every pickup to the nearest demand site; both tables may be large."""
    points = read_pickups(spark, folder).select("point_id", "coords")
    centers = read_site_positions(spark, folder).withColumnRenamed(
        "point_id", "site_id"
    )
    assignments = nearest.nearest_center(points, centers, "site_id").drop("coords")
    return assignments.where(col("site_id").isNotNull())


def center_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pickups assigned to each depot within its plan."""
    return scoring.compute_center_weights(
        read_pickups(spark, folder), depots(spark, folder), "depot_id", PLANS
    )


def farthest_points(spark: SparkSession, folder: str) -> DataFrame:
    """List the 101 pickups farthest from the active depots, flagging the top 100 as outliers."""
    ranked = scoring.farthest_points(nearest_center(spark, folder), OUTLIERS)
    return ranked.select("place", "point_id", "distance", "is_outlier")


def kcenter_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Score every plan by the radius that covers all but 100 pickups."""
    points = read_pickups(spark, folder)
    centers = depots(spark, folder)
    return scoring.compute_center_set_objectives(
        points, centers, PLANS, "depot_id", OUTLIERS
    )


def weighted_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Score every plan by the radius that covers all but 100 units of demand."""
    points = read_sites(spark, folder)
    centers = depots(spark, folder)
    return scoring.compute_weighted_objectives(
        points, centers, PLANS, "depot_id", OUTLIERS
    )


def objective_by_outlier_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact covering radius of the active depots for outlier budgets from 0 to 10%."""
    counts = {str(z): z for z in (0, 1, 3, 100, 200, 300)}
    fractions = {
        "0.1%": Fraction(1, 1000),
        "1%": Fraction(1, 100),
        "10%": Fraction(1, 10),
    }
    return scoring.compute_objective_by_budget(
        nearest_center(spark, folder), counts | fractions
    )


def approx_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every plan's covering radius when 0.1%, 1% or 10% of pickups are outliers."""
    points = read_pickups(spark, folder).select("point_id", "coords")
    assignments = nearest.nearest_in_each_set(
        points, depots(spark, folder), PLANS, "depot_id"
    )
    return scoring.estimate_objectives(assignments, PLANS, per_milles=[1, 10, 100])


def uncovered_points(spark: SparkSession, folder: str) -> DataFrame:
    """List the demand sites farther than 0.25 from every depot in plan 2."""
    points = read_sites(spark, folder).select("point_id", "coords", "weight")
    uncovered = scoring.find_uncovered_points(
        points, depots(spark, folder, 2), DEPOT_RADIUS, "depot_id"
    )
    return uncovered.select("point_id", *axis_columns(MAP_DIMENSION), "weight")


def uncovered_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each plan's uncovered demand at doubling radii; at most 100 units is feasible."""
    points = read_sites(spark, folder)
    centers = depots(spark, folder)
    radii = [0.125, 0.25, 0.5, 1, 2, 4, 8]
    return scoring.uncovered_weight(points, centers, PLANS, "depot_id", radii, OUTLIERS)


def center_removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how removing each active depot would change the objective and the assignments."""
    points = read_pickups(spark, folder)
    centers = depots(spark, folder, ACTIVE_PLAN_NO)
    return scoring.compute_removal_impact(points, centers, "depot_id", OUTLIERS)


def extend_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Add five centers to plan 2, each at the farthest pickup that is not an outlier."""
    points = read_pickups(spark, folder)
    centers = depots(spark, folder, 2)
    steps = refine.extend_centers(points, centers, "depot_id", count=5, z=OUTLIERS)
    return steps.select("step", "point_id", "objective_before", "objective_after")


def ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total demand within 0.00625 of each demand site."""
    points = read_sites(spark, folder)
    return balls.ball_weights(points, points, BLOCK_RADIUS)


def depot_ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the site count and total demand within 0.25 of each depot."""
    measures = {"num_sites": lit(1), "ball_weight": col("weight")}
    candidates = depots(spark, folder).withColumnRenamed("depot_id", "point_id")
    totals = balls.ball_totals(
        candidates, read_sites(spark, folder), DEPOT_RADIUS, measures
    )
    return totals.withColumnRenamed("point_id", "depot_id")


def heaviest_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Find the demand site with the most pickups within 0.00625."""
    points = with_unit_weight(read_pickups(spark, folder))
    return balls.max_weight_ball(
        read_site_positions(spark, folder), points, BLOCK_RADIUS
    )


def sparse_points(spark: SparkSession, folder: str) -> DataFrame:
    """List the pickups with at most five pickups within 0.01875, to tune the outlier budget."""
    return balls.sparse_points(read_pickups(spark, folder), radius=0.01875, max_count=5)


def approx_ball_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pickup count within 0.05 of each pickup, with a 10% radius tolerance."""
    return balls.approx_ball_counts(
        read_pickups(spark, folder), radius=0.05, tolerance=0.005
    )
