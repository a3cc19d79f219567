"""Jobs that cluster points and write centers, labels and a run report."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from reachwise.errors import require_at_least
from reachwise.frames import create_local_dataframe
from reachwise.operators.coreset import with_shard
from reachwise.operators.kcenter import (
    Clustering,
    validate_k_and_z,
    cluster_coreset,
    direct_kcenter,
    label_points,
    shard_coresets,
)
from reachwise.plans.timing import Stopwatch
from reachwise.scratch import checkpoint
from reachwise.sources import files
from reachwise.sources.point_files import read_points
from reachwise.sources.tables import write_table

# Run report templates.
DIRECT_REPORT_TEMPLATE = """\
Input size n = {n}
Number of centers k = {k}
Number of outliers z = {z}
Initial guess = {initial_guess}
Final guess = {final_guess}
Number of guesses = {num_guesses}
Objective function = {objective}
Time of the search = {search_ms} ms
"""
TWO_ROUND_REPORT_TEMPLATE = """\
File : {path}
Number of points N = {n}
Number of centers k = {k}
Number of outliers z = {z}
Number of partitions L = {num_shards}
Time to read from file: {reading_ms} ms
Initial guess = {initial_guess}
Final guess = {final_guess}
Number of guesses = {num_guesses}
Time Round 1: {coreset_ms} ms
Time Round 2: {search_ms} ms
Objective function = {objective}
Time to compute objective function: {scoring_ms} ms
"""

METRIC_TYPES = {
    "n": "bigint",
    "k": "int",
    "z": "int",
    "num_shards": "int",
    "solver_points": "bigint",
    "num_centers": "int",
    "initial_guess": "double",
    "final_guess": "double",
    "num_guesses": "int",
    "uncovered_weight": "bigint",
    "objective": "double",
    "reading_ms": "bigint",
    "coreset_ms": "bigint",
    "search_ms": "bigint",
    "scoring_ms": "bigint",
}


def build_metrics_schema(*names: str) -> str:
    """Return the DDL schema for the named metrics."""
    return ", ".join(f"{name} {METRIC_TYPES[name]}" for name in names)


@dataclass(frozen=True)
class ClusteringRun:
    """A run's centers and its metrics (``figures``), keyed as in ``METRIC_TYPES``."""

    centers: DataFrame
    figures: dict[str, Any]

    @classmethod
    def of(cls, clustering: Clustering, **metrics: Any) -> "ClusteringRun":
        """Build a run from the clustering's search metrics and caller-supplied ``metrics``."""
        search_metrics = {
            name: value
            for name, value in vars(clustering).items()
            if name in METRIC_TYPES
        }
        return cls(
            clustering.centers,
            {"n": clustering.total_weight, **search_metrics, **metrics},
        )

    def table(self, *names: str) -> DataFrame:
        """Return each center's rank and id, with the named metrics on every row."""
        metric_columns = (
            lit(self.figures[name]).cast(METRIC_TYPES[name]).alias(name)
            for name in names
        )
        return self.centers.select("center_rank", "point_id", *metric_columns)

    def summary(self, *names: str) -> DataFrame:
        """Return the named metrics as a single row."""
        return create_local_dataframe(
            self.centers.sparkSession, [self.figures], build_metrics_schema(*names)
        )


def run_direct(
    points: DataFrame, k: int, z: int, num_points: int | None = None
) -> ClusteringRun:
    """Cluster all points directly and score the centers, timing both phases."""
    stopwatch = Stopwatch()
    with stopwatch.phase("search"):
        clustering = direct_kcenter(points, k, z, num_points)
    with stopwatch.phase("scoring"):
        objective = clustering.objective(points, z)
    return ClusteringRun.of(
        clustering, k=k, z=z, objective=objective, **stopwatch.milliseconds
    )


def run_two_round(
    points: DataFrame,
    k: int,
    z: int,
    num_shards: int,
    max_shard_rows: int | None = None,
) -> ClusteringRun:
    """Build coresets, cluster them and score the centers on all points, timing each phase."""
    stopwatch = Stopwatch()
    with stopwatch.phase("coreset"):
        coreset_points = shard_coresets(
            points, k, z, num_shards, max_shard_rows=max_shard_rows
        )
        coreset = checkpoint(coreset_points)
    with stopwatch.phase("search"):
        clustering = cluster_coreset(coreset, k, z, num_shards)
    with stopwatch.phase("scoring"):
        objective = clustering.objective(points, z)
    return ClusteringRun.of(
        clustering,
        k=k,
        z=z,
        num_shards=num_shards,
        objective=objective,
        **stopwatch.milliseconds,
    )


def _publish(
    run: ClusteringRun, template: str, path: str, output: str
) -> ClusteringRun:
    write_table(run.centers.coalesce(1), f"{output}/centers")
    spark = run.centers.sparkSession
    report = template.format(path=path, **run.figures)
    files.write_text(
        spark, files.mark_managed_output(spark, f"{output}/report.txt"), report
    )
    return run


def run_direct_job(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    z: int,
    dimension: int | None = None,
    strict: bool = False,
) -> ClusteringRun:
    """Cluster point files directly; write ``centers``, ``quarantine`` and ``report.txt``."""
    validate_k_and_z(k, z)
    parsed = read_points(spark, path, output, dimension, strict)
    return _publish(
        run_direct(parsed.points, k, z, parsed.num_points),
        DIRECT_REPORT_TEMPLATE,
        path,
        output,
    )


def run_two_round_job(
    spark: SparkSession,
    path: str,
    output: str,
    k: int,
    z: int,
    num_shards: int,
    dimension: int | None = None,
    strict: bool = False,
) -> ClusteringRun:
    """Cluster point files using coresets; write ``centers``, ``quarantine`` and ``report.txt``."""
    validate_k_and_z(k, z)
    require_at_least(1, num_shards=num_shards)
    stopwatch = Stopwatch()
    with stopwatch.phase("reading"):
        parsed = read_points(spark, path, output, dimension, strict)
    # Ids are line numbers, so lines are assigned to shards round-robin.
    max_shard_rows = -(-(parsed.num_points + parsed.num_bad) // num_shards)
    run = run_two_round(parsed.points, k, z, num_shards, max_shard_rows)
    run = ClusteringRun(run.centers, run.figures | stopwatch.milliseconds)
    return _publish(run, TWO_ROUND_REPORT_TEMPLATE, path, output)


def write_shards(points: DataFrame, num_shards: int, output: str) -> DataFrame:
    """Write points to ``<output>/shards``, partitioned by shard; return stats per written shard.

    Rebalancing produces evenly sized files and lets multiple tasks write a large shard.
    """
    sharded = with_shard(points.select("point_id", "coords"), num_shards).hint(
        "rebalance", "shard"
    )
    return (
        write_table(sharded, f"{output}/shards", "shard")
        .groupBy("shard")
        .agg(
            count("*").alias("num_points"),
            F.min("point_id").alias("first_point_id"),
            F.max("point_id").alias("last_point_id"),
        )
    )


def write_assignments(
    clustering: Clustering, points: DataFrame, z: int, output: str
) -> DataFrame:
    """Write ``centers`` and the labelled ``points`` under ``output``; return the written points."""
    write_table(clustering.centers.coalesce(1), f"{output}/centers")
    return write_table(label_points(clustering, points, z), f"{output}/points")
