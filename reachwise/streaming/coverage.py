"""Streaming jobs that monitor how well a fixed set of centers covers incoming points.

Each batch is pre-aggregated before it is merged with the stored state, so a hot center or fleet
contributes a few rows to the merge rather than all its points.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from reachwise.operators import scoring
from reachwise.operators.nearest import nearest_center
from reachwise.scratch import cached
from reachwise.sources.stores import (
    BatchTable,
    SnapshotTable,
    fingerprint,
    record_or_validate_parameters,
)
from reachwise.streaming.job import StreamJob


class _DepotJob(StreamJob):
    """A job whose state is valid for only one set of depots (``depot_id`` and ``coords``)."""

    def __init__(self, depots: DataFrame, folder: str, **parameters: float):
        super().__init__(depots.sparkSession, folder)
        self.depots = depots.select("depot_id", "coords")
        job_parameters = {"set of depots": fingerprint(self.depots), **parameters}
        record_or_validate_parameters(self.spark, folder, job_parameters)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"points": stream.writeStream.foreachBatch(self.add_batch)}

    @abstractmethod
    def add_batch(self, points: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of points. Replaying the latest batch is idempotent."""


class DailyDepotLoad(_DepotJob):
    """Maintains the point count and maximum distance per depot and ``picked_ts`` date."""

    def __init__(self, depots: DataFrame, folder: str):
        super().__init__(depots, folder)
        schema = "day date, depot_id bigint, weight bigint, max_distance double"
        self._days = SnapshotTable(self.spark, f"{folder}/days", schema)

    def add_batch(self, points: DataFrame, batch_id: int) -> None:
        dated = points.select(
            "point_id", "coords", col("picked_ts").cast("date").alias("day")
        )
        assigned = nearest_center(
            dated.where(col("day").isNotNull()), self.depots, "depot_id"
        )
        loads = assigned.select(
            "day",
            "depot_id",
            lit(1).alias("weight"),
            col("distance").alias("max_distance"),
        )
        grouped = loads.unionByName(self._days.latest(before=batch_id)).groupBy(
            "day", "depot_id"
        )
        agg_exprs = [
            F.sum("weight").alias("weight"),
            F.max("max_distance").alias("max_distance"),
        ]
        self._days.write(batch_id, grouped.agg(*agg_exprs))

    def result(self) -> DataFrame:
        return self._days.latest()


class UncoveredAlerts(_DepotJob):
    """Appends one alert for every point that is farther than ``radius`` from all depots."""

    def __init__(self, depots: DataFrame, folder: str, radius: float):
        super().__init__(depots, folder, radius=radius)
        self.radius = radius
        schema = "point_id bigint, fleet_id bigint, depot_id bigint, distance double"
        self._alerts = BatchTable(self.spark, f"{folder}/alerts", schema)

    def add_batch(self, points: DataFrame, batch_id: int) -> None:
        points = points.select("point_id", "coords", "fleet_id")
        alerts = scoring.find_uncovered_points(
            points, self.depots, self.radius, "depot_id"
        )
        self._alerts.write(batch_id, alerts)

    def result(self) -> DataFrame:
        return self._alerts.rows().drop("batch")


class FleetObjectives(_DepotJob):
    """Maintains each fleet's exact objective, storing only its count and z+1 largest distances."""

    def __init__(self, depots: DataFrame, folder: str, z: int):
        super().__init__(depots, folder, z=z)
        self.z = z
        schema = "fleet_id bigint, n bigint, farthest array<double>"
        self._fleets = SnapshotTable(self.spark, f"{folder}/fleets", schema)

    def add_batch(self, points: DataFrame, batch_id: int) -> None:
        valid = points.where(col("fleet_id").isNotNull()).select(
            "fleet_id", "point_id", "coords"
        )
        assigned = nearest_center(valid, self.depots, "depot_id")
        with cached(assigned.select("fleet_id", "point_id", "distance")) as distances:
            counts = distances.groupBy("fleet_id").agg(count("*").alias("n"))
            farthest = scoring.farthest_points(distances, self.z, ["fleet_id"]).select(
                "fleet_id", array("distance").alias("farthest")
            )
            batch_stats = counts.unionByName(farthest, allowMissingColumns=True)
            sorted_dists = sort_array(flatten(collect_list("farthest")), asc=False)
            merged = (
                batch_stats.unionByName(self._fleets.latest(before=batch_id))
                .groupBy("fleet_id")
                .agg(
                    F.sum("n").alias("n"),
                    F.slice(sorted_dists, 1, self.z + 1).alias("farthest"),
                )
            )
            self._fleets.write(batch_id, merged)

    def result(self) -> DataFrame:
        """Return each fleet's point count and objective (null for z or fewer points)."""
        objective = get("farthest", self.z).alias("objective")
        return self._fleets.latest().select("fleet_id", "n", objective)
