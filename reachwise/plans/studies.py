"""Comparisons that help choose the method and the parameters of a clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from reachwise.frames import create_local_dataframe
from reachwise.operators import scoring
from reachwise.operators.coreset import weighted_coreset
from reachwise.operators.kcenter import (
    validate_k_and_z,
    kcenter_on_grid,
    search_coreset,
    shard_coresets,
)
from reachwise.operators.nearest import nearest_in_each_set, top_distances_reducer
from reachwise.operators.radii import TIGHT_STEP
from reachwise.plans.kcenter_jobs import build_metrics_schema, run_direct, run_two_round
from reachwise.scratch import checkpoint


def shard_count_sweep(
    points: DataFrame, k: int, z: int, shard_counts: Sequence[int]
) -> DataFrame:
    """Run two-round clustering for each shard count and return its metrics and phase timings.

    Runs are sequential so that contention for cluster resources does not affect the timings.
    """
    metrics = [
        run_two_round(points, k, z, num_shards).figures for num_shards in shard_counts
    ]
    schema = build_metrics_schema(
        *("num_shards", "solver_points", "num_centers", "initial_guess", "final_guess"),
        *("num_guesses", "objective", "coreset_ms", "search_ms", "scoring_ms"),
    )
    results = create_local_dataframe(points.sparkSession, metrics, schema)
    return results.withColumnRenamed("solver_points", "coreset_size")


def parameter_sweep(
    points: DataFrame, k_values: Sequence[int], z_values: Sequence[int], num_shards: int
) -> DataFrame:
    """Return two-round clustering metrics for every combination of k and z.

    A smaller coreset is a prefix of a larger one, so all runs share one traversal and one scoring
    scan, and their searches run in parallel. No row is returned when z >= the number of points.
    """
    validate_k_and_z(min(k_values), min(z_values))
    param_grid = [(k, z) for k in set(k_values) for z in set(z_values)]
    sizes = [k + z + 1 for k, z in param_grid]
    points = points.select("point_id", "coords")
    params = array(
        *(struct(lit(k).alias("k"), lit(z).alias("z")) for k, z in param_grid)
    )
    k, z = col("k"), col("z")
    coresets = weighted_coreset(points, sizes, num_shards).select("*", inline(params))
    coresets = coresets.where(col("size") == k + z + 1)
    centers = checkpoint(
        search_coreset(coresets, num_shards * max(sizes), by=["k", "z"], k=k, z=z)
    )

    reducer = top_distances_reducer(max(z_values) + 1)
    assignments = nearest_in_each_set(
        points, centers, ["k", "z"], "center_rank", reducer
    )
    farthest = scoring.farthest_points(assignments, max(z_values), ["k", "z"])
    objectives = farthest.where(col("place") == z + 1)
    metrics = centers.groupBy("k", "z").agg(
        count("*").cast("int").alias("num_centers"),
        F.max("initial_guess").alias("initial_guess"),
        F.max("radius").alias("final_guess"),
        F.max("guess_no").alias("num_guesses"),
    )
    return metrics.join(
        objectives.select(k, z, col("distance").alias("objective")), ["k", "z"]
    )


def radius_search_trace(
    points: DataFrame, k: int, z: int, num_shards: int, alphas: Sequence[float]
) -> DataFrame:
    """Return each radius guess on the coresets, per alpha, with its objective on all points."""
    coreset = shard_coresets(points, k, z, num_shards)
    search_input = coreset.withColumn("alpha", explode(lit(sorted(set(alphas)))))
    options = {"by": ["alpha"], "k": k, "z": z, "alpha": col("alpha"), "trace": True}
    centers = checkpoint(
        search_coreset(search_input, num_shards * (k + z + 1), **options)
    )
    keys = ["alpha", "guess_no"]
    feasible = (col("uncovered_weight") <= z).alias("feasible")
    return (
        centers.where(col("center_rank") == 0)
        .join(
            scoring.compute_center_set_objectives(
                points, centers, keys, "center_rank", z
            ),
            keys,
        )
        .select(
            *keys, "radius", "num_centers", "uncovered_weight", feasible, "objective"
        )
    )


def direct_vs_two_round(
    points: DataFrame, k: int, z: int, num_shards: int
) -> DataFrame:
    """Compare both methods; ``ratio`` is each objective divided by the direct objective."""
    direct = run_direct(points, k, z).figures
    two_round = run_two_round(points, k, z, num_shards).figures
    rows = [{"method": "direct", **direct}, {"method": "two_round", **two_round}]
    metric_cols = (
        "solver_points",
        "num_centers",
        "final_guess",
        "num_guesses",
        "objective",
    )
    results = create_local_dataframe(
        points.sparkSession,
        rows,
        f"method string, {build_metrics_schema(*metric_cols)}",
    )
    return results.withColumn(
        "ratio", try_divide("objective", lit(direct["objective"]))
    )


def coreset_quality(
    points: DataFrame, sizes: Sequence[int], num_shards: int
) -> DataFrame:
    """Compute max and mean point-to-coreset distance for each per-shard size ``m``, in one pass."""
    coresets = weighted_coreset(points.select("point_id", "coords"), sizes, num_shards)
    return coresets.groupBy(col("size").alias("m")).agg(
        count("*").alias("coreset_size"),
        F.max("reach").alias("max_error"),
        (F.sum("distance_sum") / F.sum("weight")).alias("mean_error"),
    )


def optimality_gap(
    points: DataFrame, k: int, z: int, num_shards: int, factor: float
) -> DataFrame:
    """Bound the optimal objective for k input points as centers and compare the two-round result.

    ``lower_bound`` is a radius at which covering a grid summary is infeasible, which only happens
    below the optimum. ``upper_bound``, at most ``factor`` times that, is the objective of the
    returned centers. ``gap`` is an upper bound on the approximation ratio of the two-round centers.
    The result is empty if there are at most z points.
    """
    metric_cols = ("two_round_objective", "upper_bound", "lower_bound", "gap")
    schema = ", ".join(
        ["point_id bigint", "n bigint", *(f"{name} double" for name in metric_cols)]
    )
    if (n := points.count()) <= z:
        return create_local_dataframe(points.sparkSession, [], schema)
    run = run_two_round(points, k, z, num_shards, n)
    on_grid = kcenter_on_grid(points, k, z, factor)
    two_round = run.figures["objective"]
    lower = on_grid.final_guess / TIGHT_STEP
    upper = min(two_round, on_grid.objective(points, z))
    metrics = dict(
        zip(
            metric_cols, (two_round, upper, lower, two_round / lower if lower else None)
        )
    )
    centers = (run if upper == two_round else on_grid).centers.collect()
    rows = ({"point_id": center.point_id, "n": n, **metrics} for center in centers)
    return create_local_dataframe(points.sparkSession, rows, schema)
