"""k-center with z outliers: at most k input points that have all but z points close by.

The *direct* method searches for the radius on all points. The *two-round* method first reduces
each shard to a weighted coreset and searches only on those, and is the one for large inputs.

A caller that already knows ``num_points`` can pass it, which may save a job that counts them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    when,
)

from reachwise.errors import InputError, require_at_least
from reachwise.frames import null_safe_join, create_local_dataframe, select_schema
from reachwise.functions.geometry import axes
from reachwise.operators import scoring
from reachwise.operators.coreset import partition_local_coreset, weighted_coreset
from reachwise.operators.grid import (
    cell_diameter_bound,
    first_point_aggregates,
    snapped_axes,
)
from reachwise.operators.nearest import distance_to_group_centers, nearest_center
from reachwise.operators.radii import TIGHT_STEP, doubling, tightest
from reachwise.operators.search import solve
from reachwise.points import get_dimension, with_unit_weight
from reachwise.scratch import checkpoint

# A pick is at most twice the optimal radius from the points it stands for.
CORESET_ALPHA = 2
# Cells across the bulk of the points, in the first grid that is tried.
_INITIAL_GRID_CELLS = 256


@dataclass(frozen=True)
class Clustering:
    """The result of a radius search.

    Attributes:
        centers: ``center_rank`` (order of choice, from 0), ``point_id`` and ``coords``. There may
            be fewer than k.
        num_guesses: Radii from the initial to the final guess, both included.
        solver_points: How many points or picks the search ran on.
        total_weight: Their weight, which for unweighted input is the number of points.
    """

    centers: DataFrame
    num_centers: int
    initial_guess: float
    final_guess: float
    num_guesses: int
    uncovered_weight: int
    solver_points: int
    total_weight: int

    @classmethod
    def of(cls, solved: DataFrame, z: int) -> "Clustering":
        """Fetch the at most k rows of an accepted attempt.

        Raises:
            InputError: If there are none, because the input weighed at most z.
        """
        rows = sorted(
            (row.asDict() for row in solved.collect()), key=itemgetter("center_rank")
        )
        if not rows:
            raise InputError(
                f"nothing to cluster: the input has at most z = {z} points"
            )
        schema = select_schema(solved, ["center_rank", "point_id", "coords"])
        return cls(
            centers=create_local_dataframe(solved.sparkSession, rows, schema),
            num_centers=len(rows),
            initial_guess=rows[0]["initial_guess"],
            final_guess=rows[0]["radius"],
            num_guesses=rows[0]["guess_no"],
            uncovered_weight=rows[0]["uncovered_weight"],
            solver_points=rows[0]["solver_points"],
            total_weight=rows[0]["total_weight"],
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the ``center_rank`` of each point's nearest center and the ``distance`` to it."""
        return nearest_center(points, self.centers, "center_rank")

    def objective(self, points: DataFrame, z: int) -> float | None:
        """Return the exact radius that covers all but the z farthest points."""
        return scoring.objective(self.assign(points.select("point_id", "coords")), z)


def validate_k_and_z(k: int, z: int) -> None:
    """Refuse a clustering without centers or with a negative number of outliers."""
    require_at_least(1, k=k)
    require_at_least(0, z=z)


def weighted_kcenter(
    points: DataFrame, k: int, z: int, alpha: float = 0, num_points: int | None = None
) -> Clustering:
    """Cluster weighted points, leaving at most weight z uncovered."""
    validate_k_and_z(k, z)
    require_at_least(0, alpha=alpha)
    solved = solve(points, doubling, max_group_rows=num_points, k=k, z=z, alpha=alpha)
    return Clustering.of(solved, z)


def direct_kcenter(
    points: DataFrame, k: int, z: int, num_points: int | None = None
) -> Clustering:
    """Cluster all points directly. The objective is at most three times the final guess."""
    return weighted_kcenter(with_unit_weight(points), k, z, num_points=num_points)


def shard_coresets(
    points: DataFrame,
    k: int,
    z: int,
    num_shards: int,
    by: Sequence[str] = (),
    max_shard_rows: int | None = None,
) -> DataFrame:
    """Reduce every shard to k+z+1 picks, each weighted by the number of points nearest to it."""
    validate_k_and_z(k, z)
    unweighted = points.select(*by, "point_id", "coords")
    return weighted_coreset(unweighted, k + z + 1, num_shards, by, max_shard_rows)


def search_coreset(coreset: DataFrame, max_picks: int | None, **options) -> DataFrame:
    """Run the doubling search on picks in coreset order. ``options`` go to :func:`solve`."""
    options = {"order": "position", "alpha": CORESET_ALPHA, **options}
    return solve(coreset, doubling, max_group_rows=max_picks, **options)


def cluster_coreset(coreset: DataFrame, k: int, z: int, num_shards: int) -> Clustering:
    """Choose centers among the picks of ``num_shards`` shards."""
    return Clustering.of(search_coreset(coreset, num_shards * (k + z + 1), k=k, z=z), z)


def two_round_kcenter(points: DataFrame, k: int, z: int, num_shards: int) -> Clustering:
    """Cluster points through the coresets of their shards, with one shuffle of the data."""
    return cluster_coreset(shard_coresets(points, k, z, num_shards), k, z, num_shards)


def two_round_partition_local(
    points: DataFrame, k: int, z: int
) -> tuple[Clustering, int]:
    """Cluster points through coresets of the table as it lies, with no shuffle of the data.

    The guarantee is that of :func:`two_round_kcenter`, but the centers depend on the layout. The
    search runs on the picks of all shards, however many there are. It starts from radius 0, since
    the optimum may be 0.

    Returns:
        The clustering and the number of shards that it used.
    """
    validate_k_and_z(k, z)
    coreset = partition_local_coreset(points, k + z + 1)
    num_picks, num_shards = coreset.agg(
        count("*"), count_if(col("center_rank") == 0)
    ).first()
    solved = search_coreset(coreset, num_picks, k=k, z=z, from_zero=True)
    return Clustering.of(solved, z), num_shards


def kcenter_per_group(
    points: DataFrame, by: Sequence[str], k: int, z: int, alpha: float = 0
) -> DataFrame:
    """Cluster each group of weighted points directly. Groups of at most weight z give no rows."""
    validate_k_and_z(k, z)
    require_at_least(0, alpha=alpha)
    return _rename_solution_columns(solve(points, doubling, by, k=k, z=z, alpha=alpha))


def two_round_per_group(
    points: DataFrame, by: Sequence[str], k: int, z: int, num_shards: int
) -> DataFrame:
    """Cluster and score each group through its own coresets. Groups may differ widely in size."""
    coresets = shard_coresets(points, k, z, num_shards, by)
    centers = checkpoint(
        search_coreset(coresets, num_shards * (k + z + 1), by=by, k=k, z=z)
    )
    return with_group_objectives(_rename_solution_columns(centers), points, by, k, z)


def with_group_objectives(
    centers: DataFrame, points: DataFrame, by: Sequence[str], k: int, z: int
) -> DataFrame:
    """Add to the centers of each group the exact ``objective`` over that group's points."""
    assigned = distance_to_group_centers(
        points.select(*by, "point_id", "coords"), centers, by, k
    )
    return null_safe_join(
        centers, scoring.compute_group_objectives(assigned, z, by), by
    )


def _rename_solution_columns(solved: DataFrame) -> DataFrame:
    return solved.withColumnsRenamed(
        {"radius": "final_guess", "guess_no": "num_guesses"}
    )


def allowed_slack(factor: float) -> float:
    """Return how coarse a summary may be, as a share of the optimum, to stay within ``factor``."""
    if not factor > 3 * TIGHT_STEP:
        raise InputError(
            f"the approximation factor must exceed {3 * TIGHT_STEP:.2f}, got {factor}"
        )
    return (factor - 3 * TIGHT_STEP) / 5


def kcenter_on_grid(
    points: DataFrame, k: int, z: int, factor: float = 4.0
) -> Clustering:
    """Cluster points with so many outliers that coresets of k+z+1 picks would be too large.

    All points are merged by grid cell and the cells are clustered. The search yields a lower bound
    on the optimum; if the cells were too wide for the objective to be provably within ``factor``
    of it, the grid is refined. The work follows the area that the points occupy, not z.
    """
    validate_k_and_z(k, z)
    dimension = get_dimension(points)
    tolerance = allowed_slack(factor) / TIGHT_STEP
    spans = [
        percentile_approx(axis, [0.02, 0.98], 100) for axis in axes("coords", dimension)
    ]
    widths = [span[1] - span[0] for span in points.agg(*spans).first() if span]
    side = min(max(widths, default=0.0), 1e300) / _INITIAL_GRID_CELLS or 1.0
    while True:
        cells = checkpoint(
            points.groupBy(*snapped_axes(dimension, side).values())
            .agg(
                *first_point_aggregates(dimension),
                count("*").alias("weight"),
                cell_diameter_bound(dimension).alias("diameter"),
            )
            .select("point_id", "coords", "weight", "diameter")
        )
        num_cells, slack = cells.agg(count("*"), F.max("diameter")).first()
        solved = solve(cells, tightest, max_group_rows=num_cells, k=k, z=z, slack=slack)
        clustering = Clustering.of(solved, z)
        if slack <= tolerance * clustering.final_guess:
            return clustering
        needed = tolerance * clustering.final_guess / math.sqrt(dimension)
        side = min(side / 2, max(needed, side / 8))


def label_points(clustering: Clustering, points: DataFrame, z: int) -> DataFrame:
    """Add each point's ``center_rank``, ``center_id``, ``distance`` and ``is_outlier``."""
    ids = lit([row.point_id for row in clustering.centers.collect()]).cast(
        "array<bigint>"
    )
    flagged = scoring.flag_outliers(clustering.assign(points), z)
    return flagged.withColumn("center_id", get(ids, col("center_rank")))


def cluster_profiles(clustering: Clustering, points: DataFrame, z: int) -> DataFrame:
    """Describe each center by the number and distances of its members, and its outliers."""
    member_distance = when(~col("is_outlier"), col("distance"))
    profiles = (
        scoring.flag_outliers(clustering.assign(points.select("point_id", "coords")), z)
        .groupBy("center_rank")
        .agg(
            count(member_distance).alias("num_members"),
            count_if("is_outlier").alias("num_outliers"),
            F.max(member_distance).alias("radius"),
            avg(member_distance).alias("mean_distance"),
        )
    )
    joined = clustering.centers.join(profiles, "center_rank", "left")
    return joined.fillna(0, ["num_members", "num_outliers"])
