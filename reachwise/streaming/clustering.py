"""Single-pass summarization and clustering of point streams with bounded state."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reachwise.errors import InputError
from reachwise.frames import null_safe_join
from reachwise.operators.kcenter import allowed_slack, validate_k_and_z
from reachwise.operators.radii import tightest
from reachwise.operators.search import solve
from reachwise.operators.summaries import (
    CELL_FIELDS,
    NET_FIELDS,
    cell_distance_bound,
    build_grid_summary,
    extend_net,
)
from reachwise.points import with_unit_weight
from reachwise.settings import get_limits
from reachwise.sources.stores import SnapshotTable, record_or_validate_parameters
from reachwise.streaming.job import StreamJob


class StreamCoreset(StreamJob):
    """Maintains a coreset of at most ``capacity`` weighted representatives of all points seen."""

    def __init__(self, spark: SparkSession, folder: str, capacity: int):
        super().__init__(spark, folder)
        record_or_validate_parameters(spark, folder, {"capacity": capacity})
        self.capacity = capacity
        self._net = SnapshotTable(spark, f"{folder}/coreset", NET_FIELDS)

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"points": stream.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, points: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of points. Replaying the latest batch is idempotent."""
        self._net.write(
            batch_id,
            extend_net(self._net.latest(before=batch_id), points, self.capacity),
        )

    def result(self) -> DataFrame:
        """Return the representatives; ``reach`` bounds the distance from each to its points."""
        return self._net.latest().drop("spacing")


def compute_cell_capacity(k: int, z: int, dimension: int, factor: float) -> int:
    """Return the number of summary cells needed for an objective within ``factor`` of the optimum.

    If the next finer grid has more occupied cells than k optimal balls and z outliers could
    intersect, its cells are small relative to the optimal radius.
    """
    cells_across_ball = 4 * math.sqrt(dimension) / allowed_slack(factor) + 2
    return z + math.ceil(k * cells_across_ball**dimension)


class StreamKCenter(StreamJob):
    """Publishes centers after every batch, with an objective within ``factor`` of the optimum.

    The state is a grid summary, so the centers are independent of arrival order and batch
    boundaries. State size is exponential in the dimension; for high-dimensional data, cluster the
    result of :class:`StreamCoreset` instead.

    Args:
        group: Grouping columns as a DDL string, such as ``month date``. Each group is clustered
            separately. A batch updates only the groups it contains, however late the points arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int,
        z: int,
        dimension: int,
        factor: float = 5.0,
        group: str | None = None,
    ):
        super().__init__(spark, folder)
        validate_k_and_z(k, z)
        self.k, self.z, self.dimension = k, z, dimension
        self.capacity = compute_cell_capacity(k, z, dimension, factor)
        if self.capacity > get_limits(spark, dimension).task_rows:
            raise InputError(
                f"a summary of {self.capacity} cells is too large; raise the factor"
            )
        record_or_validate_parameters(
            spark, folder, {"k": k, "z": z, "capacity": self.capacity, "group": group}
        )
        self.by = StructType.fromDDL(group).names if group else []
        key_fields = f"{group}, " if group else ""
        center_fields = (
            "center_rank int, point_id bigint, coords array<double>, n bigint"
        )
        self._cells = SnapshotTable(spark, f"{folder}/cells", key_fields + CELL_FIELDS)
        self._centers = SnapshotTable(
            spark, f"{folder}/centers", key_fields + center_fields
        )

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"points": stream.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, points: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of points. Replaying the latest batch is idempotent."""
        keys = self.by
        previous_cells = self._cells.latest(before=batch_id)
        summary = build_grid_summary(
            with_unit_weight(points), self.capacity, keys, previous_cells
        )
        cells = self._cells.write(batch_id, summary)

        # A group's centers remain valid as long as its point count is unchanged.
        counts = cells.groupBy(*keys).agg(F.sum("weight").alias("n"))
        unchanged = null_safe_join(
            self._centers.latest(before=batch_id), counts, [*keys, "n"], "semi"
        )
        changed = null_safe_join(cells, unchanged, keys, "anti") if keys else cells
        options = {
            "k": self.k,
            "z": self.z,
            "slack": cell_distance_bound(self.dimension),
        }
        solution = solve(
            changed, tightest, keys, max_group_rows=self.capacity, **options
        )
        centers = solution.withColumnRenamed("total_weight", "n").select(
            *unchanged.columns
        )
        self._centers.write(
            batch_id, centers.unionByName(unchanged) if keys else centers
        )

    def result(self) -> DataFrame:
        """Return the current centers and size ``n`` of each group with more than z points."""
        return self._centers.latest()
