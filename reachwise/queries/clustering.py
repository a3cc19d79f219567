"""Queries that build coresets and select centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachwise.operators import (
    affinity,
    coreset,
    density,
    exchange,
    kcenter,
    nets,
    refine,
    search,
    silhouette,
)
from reachwise.plans import studies
from reachwise.plans.kcenter_jobs import (
    ClusteringRun,
    run_direct,
    run_two_round,
    write_assignments,
    write_shards,
)
from reachwise.plans.model import CoverModel
from reachwise.points import axis_columns, merge_duplicate_points, with_unit_weight
from reachwise.queries.inputs import (
    MAP_DIMENSION,
    read_fleet_pickups,
    read_pickups,
    read_purchases,
    read_sensor_readings,
    read_site_positions,
    read_sites,
)
from reachwise.scratch import checkpoint, new_scratch_path
from reachwise.sources.tables import write_table

K, Z, SHARDS = 10, 100, 16
SENSOR_K, SENSOR_Z = 9, 200
TRAINING_END = "2025-07-01"

_GUESSES = ("initial_guess", "final_guess", "num_guesses")


def shard_points(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sensor readings to 16 shards and return per-shard statistics."""
    output = output or new_scratch_path(spark, "shards")
    return write_shards(read_sensor_readings(spark, folder), SHARDS, output)


def collapse_repeated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the pickups into one weighted point per position."""
    merged = merge_duplicate_points(with_unit_weight(read_pickups(spark, folder)))
    return merged.select("point_id", *axis_columns(MAP_DIMENSION), "weight")


def farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Select 210 sensor readings from each of 16 shards by farthest-first traversal."""
    coresets = coreset.weighted_coreset(
        read_sensor_readings(spark, folder), SENSOR_K + SENSOR_Z + 1, SHARDS
    )
    return coresets.select("shard", "center_rank", "point_id", "pick_distance")


def global_farthest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Run farthest-first traversal on all sensor readings and return radii for 1 to 25 centers."""
    return coreset.traversal_radii(read_sensor_readings(spark, folder), k=25).drop(
        "coords"
    )


def weighted_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a 111-point weighted coreset for each of 16 shards of pickups."""
    coresets = kcenter.shard_coresets(read_pickups(spark, folder), K, Z, SHARDS)
    return coresets.select(
        "shard", "center_rank", "point_id", *axis_columns(MAP_DIMENSION), "weight"
    )


def multilevel_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the coresets of 64 shards of pickups, eight at a time, into 111 weighted points."""
    merged = coreset.multilevel_coreset(
        read_pickups(spark, folder), K + Z + 1, num_shards=64, fan_in=8
    )
    return merged.select("center_rank", "point_id", "weight")


def fixed_radius_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build a weighted coreset that covers every pickup within radius 0.03125."""
    return nets.fixed_radius_coreset(read_pickups(spark, folder), radius=0.03125).drop(
        "coords"
    )


def coreset_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the coreset error on the sensor readings for 16 to 256 points per shard."""
    return studies.coreset_quality(
        read_sensor_readings(spark, folder), [16, 32, 64, 128, 256], SHARDS
    )


def initial_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fleet's initial search radius for 3 centers and 10 outliers."""
    return search.compute_initial_radius(
        read_fleet_pickups(spark, folder), k=3, z=10, by=["fleet_id"]
    )


def greedy_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Greedily select 10 demand sites to cover the most demand at radius 0.03125."""
    return search.greedy_cover(read_sites(spark, folder), K, radius=0.03125).drop(
        "coords"
    )


def weighted_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 centers among the demand sites that leave at most 100 units uncovered."""
    clustering = kcenter.weighted_kcenter(read_sites(spark, folder), K, Z, alpha=2)
    return ClusteringRun.of(clustering).table(*_GUESSES, "uncovered_weight")


def kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Run and score direct k-center on all demand site positions, ignoring 10 outliers."""
    return run_direct(read_site_positions(spark, folder), K, z=10).table(
        *_GUESSES, "objective"
    )


def mr_kcenter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 centers for the pickups using 16 coresets, ignoring 100 outliers."""
    return run_two_round(read_pickups(spark, folder), K, Z, SHARDS).table(
        *_GUESSES, "objective"
    )


def kcenter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-row summary of the two-round clustering of the sensor readings."""
    run = run_two_round(read_sensor_readings(spark, folder), SENSOR_K, SENSOR_Z, SHARDS)
    return run.summary("n", "k", "z", "num_shards", *_GUESSES, "objective")


def kcenter_any_partitioning(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the sensor readings using coresets of the existing partitions to avoid a shuffle."""
    points = read_sensor_readings(spark, folder)
    clustering, num_shards = kcenter.two_round_partition_local(
        points, SENSOR_K, SENSOR_Z
    )
    objective = clustering.objective(points, SENSOR_Z)
    run = ClusteringRun.of(clustering, num_shards=num_shards, objective=objective)
    return run.table("n", "num_shards", "final_guess", "objective").drop("center_rank")


def kcenter_outlier_share(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the pickups with a 1% outlier budget; ``radius`` excludes twice that many points."""
    points = read_pickups(spark, folder)
    z = points.count() // 100
    clustering = kcenter.kcenter_on_grid(points, K, 2 * z)
    run = ClusteringRun.of(clustering, objective=clustering.objective(points, 2 * z))
    return run.table("n", "objective").select(
        "point_id",
        "n",
        lit(z).cast("long").alias("z"),
        col("objective").alias("radius"),
    )


def kcenter_per_territory(spark: SparkSession, folder: str) -> DataFrame:
    """Select 3 centers per sales territory, leaving at most 3 units of demand uncovered."""
    sites = read_sites(spark, folder).where(col("territory_id").isNotNull())
    centers = kcenter.kcenter_per_group(sites, ["territory_id"], k=3, z=3)
    return centers.select(
        "territory_id", "center_rank", "point_id", *_GUESSES, "uncovered_weight"
    )


def kcenter_per_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Select 3 centers for each fleet using 8 coresets, ignoring 10 outliers per fleet."""
    points = read_fleet_pickups(spark, folder)
    centers = kcenter.two_round_per_group(points, ["fleet_id"], k=3, z=10, num_shards=8)
    return centers.withColumnRenamed("total_weight", "n").select(
        "fleet_id",
        "center_rank",
        "point_id",
        "n",
        "final_guess",
        "num_guesses",
        "objective",
    )


def cluster_assignments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the sensor readings and write each with its center, distance and outlier flag."""
    output = output or new_scratch_path(spark, "assignments")
    points = read_sensor_readings(spark, folder)
    z = 300
    clustering = kcenter.two_round_kcenter(points, SENSOR_K, z, SHARDS)
    assignments = write_assignments(clustering, points, z, output)
    return assignments.select(
        "point_id", "center_rank", "center_id", "distance", "is_outlier"
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the center, size, spread and outlier count of each cluster of pickups."""
    points = read_pickups(spark, folder)
    profiles = kcenter.cluster_profiles(
        kcenter.two_round_kcenter(points, K, Z, SHARDS), points, Z
    )
    metric_cols = ("num_members", "num_outliers", "radius", "mean_distance")
    return profiles.select(
        "center_rank", "point_id", *axis_columns(MAP_DIMENSION), *metric_cols
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers by purchase variety and frequency, and flag the top 10 outliers."""
    points = checkpoint(affinity.customer_points(read_purchases(spark, folder)))
    z = 10
    clustering = kcenter.two_round_kcenter(points, 5, z, SHARDS)
    return kcenter.label_points(clustering, points, z).select(
        col("point_id").alias("customer_id"),
        "center_rank",
        col("center_id").alias("center_customer_id"),
        "distance",
        "is_outlier",
    )


def kcenter_holdout_scoring(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit a model on pickups before July 2025, save it, and flag later ones it does not cover."""
    output = output or new_scratch_path(spark, "holdout")
    points = read_pickups(spark, folder)
    path = f"{output}/model"
    is_training = col("picked_ts") < lit(TRAINING_END).cast("timestamp_ntz")
    CoverModel.fit(points.where(is_training), K, Z, SHARDS).save(path)
    holdout = points.where(~is_training).select("point_id", "coords")
    return CoverModel.load(spark, path).score(holdout).drop("coords")


def shard_count_sweep(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster the pickups with 8 to 64 shards; the saved report also includes phase timings."""
    output = output or new_scratch_path(spark, "shard-count-sweep")
    runs = studies.shard_count_sweep(read_pickups(spark, folder), K, Z, [8, 16, 32, 64])
    report = write_table(runs.coalesce(1), f"{output}/report")
    return report.drop("coreset_ms", "search_ms", "scoring_ms")


def parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the sensor readings over a grid of k and z values for parameter tuning."""
    return studies.parameter_sweep(
        read_sensor_readings(spark, folder), [3, 9, 10], [0, 100, 200], SHARDS
    )


def radius_search_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return every radius guess on the pickup coresets, for alpha 0, 1 and 2."""
    return studies.radius_search_trace(
        read_pickups(spark, folder), K, Z, SHARDS, alphas=[0, 1, 2]
    )


def center_swap_refinement(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the pickups' two-round centers by local search until no swap improves them."""
    points = read_pickups(spark, folder)
    initial = kcenter.two_round_kcenter(points, K, Z, SHARDS)
    refined = exchange.swap_centers(points, initial.centers, K, Z)
    return refined.centers.select(
        "center_rank",
        "point_id",
        *axis_columns(MAP_DIMENSION),
        lit(refined.num_swaps).alias("num_swaps"),
        lit(refined.initial_objective).alias("initial_objective"),
        lit(refined.objective).alias("objective"),
    )


def trimmed_kmeans_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit trimmed k-means (k=10, z=100) to the pickups and compare with the two-round centers."""
    points = read_pickups(spark, folder)
    coresets = checkpoint(kcenter.shard_coresets(points, K, Z, SHARDS))
    initial = kcenter.cluster_coreset(coresets, K, Z, SHARDS)
    fit = refine.trimmed_kmeans(points, initial.centers, coresets, K, Z)
    metric_cols = ("num_members", "cost", lit(fit.baseline_cost).alias("baseline_cost"))
    return fit.clusters.select("cluster_no", *axis_columns(MAP_DIMENSION), *metric_cols)


def density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Split the pickups into density-based clusters (6 or more points within 0.01875) and noise."""
    return density.density_clusters(
        read_pickups(spark, folder), radius=0.01875, min_points=6
    )


def kcenter_optimality_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the pickups' two-round objective with lower and upper bounds on the optimum."""
    return studies.optimality_gap(read_pickups(spark, folder), K, Z, SHARDS, factor=4)


def cluster_silhouette(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute per-pickup silhouette scores for the two-round clustering and save their means."""
    output = output or new_scratch_path(spark, "silhouette")
    points = read_pickups(spark, folder)
    labelled = kcenter.label_points(
        kcenter.two_round_kcenter(points, K, Z, SHARDS), points, Z
    )
    scores = silhouette.compute_silhouettes(
        labelled.where(~col("is_outlier")), tolerance=0.05
    )
    write_table(silhouette.compute_mean_silhouettes(scores), f"{output}/report")
    return scores
