"""Two-round clustering that checkpoints each stage, so that an interrupted run can be resumed."""

import itertools
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reachwise.errors import require_at_least
from reachwise.operators.kcenter import (
    Clustering,
    validate_k_and_z,
    search_coreset,
    shard_coresets,
)
from reachwise.plans.kcenter_jobs import ClusteringRun
from reachwise.sources.stores import (
    StageTable,
    fingerprint,
    record_or_validate_parameters,
)

_POINT_SCHEMA = "point_id bigint, coords array<double>"
_CORESET_SCHEMA = f"position bigint, {_POINT_SCHEMA}, weight bigint"
_GUESS_SCHEMA = (
    f"center_rank int, {_POINT_SCHEMA}, guess_no int, radius double, initial_guess double,"
    " uncovered_weight bigint, solver_points bigint, total_weight bigint"
)
_CENTERS_SCHEMA = f"center_rank int, {_POINT_SCHEMA}, objective double"


class _StageLimitReached(Exception):
    """Raised when running another stage would exceed ``max_stages``."""


def resume_two_round(
    points: DataFrame,
    folder: str,
    k: int,
    z: int,
    num_shards: int,
    max_stages: int | None = None,
) -> ClusteringRun | None:
    """Start or resume the run in ``folder``. The result equals that of an uninterrupted run.

    The stages are the ``coreset``, each radius guess in ``guesses``, and the scored ``centers``.
    Completed stages are read from storage, and a partially written stage is recomputed.

    Args:
        max_stages: Run at most this many new stages, and return ``None`` if more remain.

    Raises:
        InputError: If the folder belongs to a run with different points or parameters.
    """
    validate_k_and_z(k, z)
    require_at_least(1, num_shards=num_shards)
    spark, points = points.sparkSession, points.select("point_id", "coords")
    parameters = {
        "input": fingerprint(points),
        "k": k,
        "z": z,
        "num_shards": num_shards,
    }
    record_or_validate_parameters(spark, folder, parameters)
    stage_counter = itertools.count()

    def load_or_run_stage(
        name: str, schema: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        table = StageTable(spark, f"{folder}/{name}", schema)
        if table.is_finished():
            return table.read()
        if next(stage_counter) == max_stages:
            raise _StageLimitReached
        return table.write(compute())

    def score_centers() -> DataFrame:
        objective = lit(clustering.objective(points, z))
        return clustering.centers.withColumn("objective", objective).coalesce(1)

    try:
        coreset = load_or_run_stage(
            "coreset",
            _CORESET_SCHEMA,
            partial(shard_coresets, points, k, z, num_shards),
        )
        search = partial(search_coreset, coreset, num_shards * (k + z + 1), k=k, z=z)
        for guess_no in itertools.count(1):
            guess_result = load_or_run_stage(
                f"guesses/{guess_no}", _GUESS_SCHEMA, partial(search, only=guess_no)
            )
            clustering = Clustering.of(guess_result, z)
            if clustering.uncovered_weight <= z:
                break
        objective = (
            load_or_run_stage("centers", _CENTERS_SCHEMA, score_centers)
            .first()
            .objective
        )
    except _StageLimitReached:
        return None
    return ClusteringRun.of(
        clustering, k=k, z=z, num_shards=num_shards, objective=objective
    )
