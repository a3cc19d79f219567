"""Approximate silhouette scores for all cluster members in linear time, with bounded error.

For a cell of points with centroid ``c`` and variance ``v``, the mean distance from any position at
distance ``d`` from ``c`` lies between ``d`` and ``sqrt(d * d + v)``. A few hundred cells per
cluster therefore give lower and upper bounds on every mean distance. If any row's bounds are too
far apart, the grid is refined.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log2,
    rint,
    try_divide,
    var_pop,
)

from reachwise.errors import InputError
from reachwise.frames import collect_if_small, prepare_lookup_table
from reachwise.functions.geometry import axes, euclidean_distance
from reachwise.kernels.blocks import (
    get_axes,
    blocks_of,
    group_row_indices,
    with_columns,
)
from reachwise.kernels.neighbours import distance_matrix
from reachwise.operators.popularity import with_total_row
from reachwise.points import get_dimension
from reachwise.scratch import cached, checkpoint, stage
from reachwise.settings import get_limits

_RESULT_SCHEMA = "point_id bigint, center_rank int, own_distance double, other_distance double, loose boolean"
_MATRIX_CELLS = 2**16


class _CellStats(NamedTuple):
    """The centroids, sizes and variances of one cluster's grid cells."""

    axes: np.ndarray
    sizes: np.ndarray
    variances: np.ndarray

    def distance_sums(self, positions: np.ndarray) -> np.ndarray:
        """Return a lower and an upper bound on each position's total distance to the cluster."""
        bounds = np.zeros((2, positions.shape[1]))
        chunk_size = _MATRIX_CELLS // len(self.sizes) + 1
        for start in range(0, positions.shape[1], chunk_size):
            lower = distance_matrix(positions[:, start : start + chunk_size], self.axes)
            upper = np.sqrt(lower * lower + self.variances)
            bounds[:, start : start + chunk_size] = (
                lower @ self.sizes,
                upper @ self.sizes,
            )
        return bounds


def compute_silhouettes(members: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Estimate each member's silhouette score, using ``center_rank`` as the cluster label.

    Returns:
        ``point_id``, ``center_rank``, ``own_distance`` (the mean distance to the other members of
        its cluster), ``other_distance`` (the smallest mean distance to another cluster) and
        ``silhouette``. Both distances have a relative error within ``tolerance`` on every row. If
        there are no members to compare with, the distance is null and the silhouette is 0.

    Raises:
        InputError: If the tolerance requires too many cells to broadcast, as in high dimensions.
    """
    if not 0 < tolerance < 1:
        raise InputError(f"tolerance must be between 0 and 1, got {tolerance}")
    dimension = get_dimension(members)
    with cached(members.select("point_id", "coords", "center_rank")) as members:
        means = members.groupBy("center_rank").agg(_centroid(dimension).alias("mean"))
        centroid_distances = members.join(
            prepare_lookup_table(means), "center_rank"
        ).withColumn("distance", euclidean_distance("coords", "mean", dimension))
        spreads = centroid_distances.groupBy("center_rank").agg(
            avg("distance").alias("spread")
        )
        member_stats = centroid_distances.join(
            prepare_lookup_table(spreads), "center_rank"
        )
        for grid_depth in itertools.count(2):
            estimates = stage(
                _estimate_member_distances(
                    members, _cells(member_stats, grid_depth), tolerance
                ),
                "silhouettes",
            )
            if estimates.where("loose").isEmpty():
                break
    intra_distance = col("own_distance")
    inter_distance = col("other_distance")
    silhouette = coalesce(
        try_divide(
            inter_distance - intra_distance, greatest(intra_distance, inter_distance)
        ),
        lit(0.0),
    )
    return estimates.drop("loose").withColumn("silhouette", silhouette)


def compute_mean_silhouettes(silhouettes: DataFrame) -> DataFrame:
    """Return ``num_members`` and ``mean_silhouette`` per cluster and overall."""
    aggregates = count("*").alias("num_members"), avg("silhouette").alias(
        "mean_silhouette"
    )
    return with_total_row(
        silhouettes.groupBy("center_rank").agg(*aggregates),
        silhouettes.agg(*aggregates),
    )


def _centroid(dimension: int) -> Column:
    """Return a group's mean, clamped to its range to avoid rounding error on identical points."""
    coord_columns = axes("coords", dimension)
    return array(*(least(greatest(avg(x), F.min(x)), F.max(x)) for x in coord_columns))


def _cells(member_stats: DataFrame, grid_depth: int) -> dict[int, _CellStats]:
    """Summarise each cluster on a grid whose cell size grows with the distance from its mean."""
    dimension = get_dimension(member_stats)
    distance_bucket = rint(log2(greatest("distance", "spread")))
    cell_width = F.pow(lit(2.0), distance_bucket - grid_depth)
    offsets = (
        x - mean for x, mean in zip(axes("coords", dimension), axes("mean", dimension))
    )
    cells = member_stats.groupBy(
        "center_rank", distance_bucket, *(rint(x / cell_width) for x in offsets)
    ).agg(
        _centroid(dimension).alias("coords"),
        count("*").cast("double").alias("size"),
        sum(map(var_pop, axes("coords", dimension))).alias("variance"),
    )
    cells = checkpoint(cells.select("center_rank", "coords", "size", "variance"))
    local_cells = collect_if_small(
        cells, get_limits(member_stats.sparkSession, dimension).broadcast_rows
    )
    if local_cells is None:
        raise InputError("the clusters need too many cells for this tolerance")
    clusters = (
        local_cells.take(indices)
        for indices in group_row_indices(local_cells, ["center_rank"])
    )
    return {
        cluster["center_rank"][0].as_py(): _CellStats(
            get_axes(cluster),
            cluster["size"].to_numpy(),
            cluster["variance"].to_numpy(),
        )
        for cluster in clusters
    }


def _estimate_member_distances(
    members: DataFrame, clusters: dict[int, _CellStats], tolerance: float
) -> DataFrame:
    """Estimate both distances as the midpoint of their bounds; flag wide bounds as ``loose``."""
    spark = members.sparkSession
    broadcast_clusters = spark.sparkContext.broadcast(clusters)
    block_rows = get_limits(spark).tile_rows

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, block_rows):
            for indices in group_row_indices(block, ["center_rank"]):
                group = block.take(indices)
                center_rank = block["center_rank"][indices[0]].as_py()
                bounds = _compute_mean_distance_bounds(
                    get_axes(group), center_rank, broadcast_clusters.value
                )
                intra_distance, inter_distance = (
                    pa.array(midpoints, from_pandas=True)
                    for midpoints in bounds.mean(axis=1)
                )
                is_loose = (bounds[:, 1] > (1 + 1.99 * tolerance) * bounds[:, 0]).any(
                    axis=0
                )
                new_columns = {
                    "own_distance": intra_distance,
                    "other_distance": inter_distance,
                    "loose": is_loose,
                }
                yield from with_columns(
                    group.drop_columns("coords"), **new_columns
                ).to_batches()

    return members.mapInArrow(estimate_partition, _RESULT_SCHEMA)


def _compute_mean_distance_bounds(
    positions: np.ndarray, center_rank: int, clusters: dict[int, _CellStats]
) -> np.ndarray:
    """Return bounds on the mean intra-cluster and nearest-cluster distances (NaN if undefined)."""
    intra_bounds, inter_bounds = bounds = np.full((2, 2, positions.shape[1]), np.nan)
    if (size := clusters[center_rank].sizes.sum()) > 1:
        intra_bounds[:] = clusters[center_rank].distance_sums(positions) / (size - 1)
    other_clusters = [cells for rank, cells in clusters.items() if rank != center_rank]
    means = (
        np.average(c.axes, axis=1, weights=c.sizes, keepdims=True)
        for c in other_clusters
    )
    lower_bounds = [distance_matrix(mean, positions)[0] for mean in means]
    # The distance to a centroid is a lower bound on the mean distance, which prunes most clusters.
    for lower_bound, cells in sorted(
        zip(lower_bounds, other_clusters), key=lambda pair: pair[0].mean()
    ):
        indices = np.flatnonzero(~(lower_bound > inter_bounds[1]))
        candidate_bounds = (
            cells.distance_sums(positions[:, indices]) / cells.sizes.sum()
        )
        inter_bounds[:, indices] = np.fmin(inter_bounds[:, indices], candidate_bounds)
    return bounds
