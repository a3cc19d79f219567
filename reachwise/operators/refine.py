"""Refine existing centers by adding new ones or by fitting unconstrained centroids."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, least, lit, sequence, struct

from reachwise.errors import InputError, require_at_least
from reachwise.frames import create_local_dataframe, select_schema
from reachwise.functions.geometry import axes
from reachwise.kernels.blocks import get_axes
from reachwise.kernels.local_search import fit_centroids
from reachwise.operators import scoring
from reachwise.operators.nearest import nearest_center
from reachwise.points import get_dimension
from reachwise.scratch import cached
from reachwise.settings import task_count


def extend_centers(
    points: DataFrame, centers: DataFrame, center_id: str, count: int, z: int
) -> DataFrame:
    """Add up to ``count`` centers, placing each at the current farthest inlier.

    Stops early when that point is at distance 0 or does not exist. Each step is one top-z scan.
    """
    require_at_least(0, count=count)
    spark = points.sparkSession
    new_centers = []
    steps = []
    assigned = nearest_center(points.select("point_id", "coords"), centers, center_id)
    with cached(assigned.select("point_id", "coords", "distance")) as baseline:
        inlier = scoring.find_farthest_inlier(baseline, z)
        while len(new_centers) < count and inlier is not None and inlier.distance:
            new_centers.append({"center_id": len(new_centers), "coords": inlier.coords})
            new_centers_df = create_local_dataframe(
                spark, new_centers, "center_id int, coords array<double>"
            )
            distances = nearest_center(
                baseline.withColumnRenamed("distance", "given"), new_centers_df
            )
            min_distances = distances.withColumn("distance", least("given", "distance"))
            previous_inlier, inlier = inlier, scoring.find_farthest_inlier(
                min_distances, z
            )
            steps.append(
                {
                    **previous_inlier.asDict(),
                    "step": len(new_centers),
                    "objective_before": previous_inlier.distance,
                    "objective_after": inlier.distance,
                }
            )
    metric_fields = "step int, objective_before double, objective_after double"
    return create_local_dataframe(
        spark, steps, select_schema(points, ["point_id", "coords"], metric_fields)
    )


class _Cluster(NamedTuple):
    centroid: tuple[float, ...]
    num_members: int
    cost: float
    mean: tuple[float, ...]


def _compute_cluster_stats(
    points: DataFrame, centroids: list[tuple[float, ...]], z: int
) -> list[_Cluster]:
    """Return exact statistics for each non-empty cluster, sorted by centroid coordinates."""
    sorted_centroids = sorted(set(centroids))
    rows = [
        {"center_id": index, "coords": list(coords)}
        for index, coords in enumerate(sorted_centroids)
    ]
    centers = create_local_dataframe(
        points.sparkSession, rows, "center_id int, coords array<double>"
    )
    inliers = scoring.flag_outliers(nearest_center(points, centers), z).where(
        ~col("is_outlier")
    )
    mean = struct(*map(avg, axes("coords", get_dimension(points))))
    stats_df = inliers.groupBy("center_id").agg(
        F.count("*"), F.sum(col("distance") * col("distance")), mean
    )
    stats = sorted(stats_df.collect())
    return [
        _Cluster(sorted_centroids[index], size, cost, tuple(coords))
        for index, size, cost, coords in stats
    ]


def _total_cost(clusters: list[_Cluster]) -> float:
    return sum(cluster.cost for cluster in clusters)


class TrimmedKMeansResult(NamedTuple):
    """The fitted ``clusters`` and the trimmed cost of the baseline centers."""

    clusters: DataFrame
    baseline_cost: float


def trimmed_kmeans(
    points: DataFrame,
    baseline: DataFrame,
    summary: DataFrame,
    k: int,
    z: int,
    tolerance: float = 0.005,
    num_starts: int = 16,
) -> TrimmedKMeansResult:
    """Fit at most k centroids to reduce the sum of squared distances, excluding z outliers.

    Several initializations run in parallel, each on the full weighted summary. The best result, or
    the baseline if that is better, is then refined by Lloyd iterations over all points until the
    relative cost improvement would be at most ``tolerance``.

    Args:
        baseline: The ``coords`` of at most k centers, whose cost the result never exceeds.
        summary: Weighted points that represent the input and fit in one task, such as a coreset.

    Returns:
        ``cluster_no`` (in coordinate order), ``coords``, ``num_members`` and ``cost``.
    """

    def fit_with_seed(block: pa.Table) -> pa.Table:
        block, seed = block.sort_by("point_id"), block["seed"][0].as_py()
        cost, centroids = fit_centroids(
            get_axes(block), block["weight"].to_numpy(), k, z, seed
        )
        return pa.table(
            {"cost": [cost], "seed": [seed], "centroids": [centroids.T.tolist()]}
        )

    def collect_coords(centers: DataFrame) -> list[tuple[float, ...]]:
        return [tuple(row.coords) for row in centers.collect()]

    seed = explode(sequence(lit(0), lit(num_starts - 1))).alias("seed")
    initial_centroids = (
        summary.select("point_id", "coords", "weight", seed)
        .repartitionById(min(num_starts, task_count(points.sparkSession)), "seed")
        .groupBy("seed")
        .applyInArrow(
            fit_with_seed, "cost double, seed bigint, centroids array<array<double>>"
        )
        .orderBy("cost", "seed")
        .limit(1)
        .select(explode("centroids").alias("coords"))
    )
    with cached(points.select("point_id", "coords")) as points:
        baseline_fit = _compute_cluster_stats(points, collect_coords(baseline), z)
        if not baseline_fit:
            raise InputError(
                f"nothing to cluster: the input has at most z = {z} points"
            )
        fit = min(
            baseline_fit,
            _compute_cluster_stats(points, collect_coords(initial_centroids), z),
            key=_total_cost,
        )
        while True:
            next_fit = _compute_cluster_stats(
                points, [cluster.mean for cluster in fit], z
            )
            if not _total_cost(next_fit) < (1 - tolerance) * _total_cost(fit):
                break
            fit = next_fit
    rows = [
        {"cluster_no": index, "coords": list(cluster.centroid), **cluster._asdict()}
        for index, cluster in enumerate(fit)
    ]
    schema = "cluster_no int, coords array<double>, num_members bigint, cost double"
    return TrimmedKMeansResult(
        create_local_dataframe(points.sparkSession, rows, schema),
        _total_cost(baseline_fit),
    )
