"""Size thresholds for choosing between a small-input plan and one that scales to any input.

Set a limit in the session config as ``spark.reachwise.<field name>``. Limits do not affect results,
except that ``task_rows`` is also the shard size for operators that use the existing partitioning
(``partition_local_coreset``, ``two_round_partition_local`` and ``extend_net``). The points those
operators select depend on the partition layout.
"""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.reachwise."

# Row limits apply to points of up to this dimension and are scaled down for higher dimensions.
_NOMINAL_DIMENSION = 8


@dataclass(frozen=True)
class Limits:
    """Row limits on the data held by a single task or process.

    Attributes:
        task_rows: Maximum points that one task holds in memory at a time.
        block_rows: Rows per block for work that can be chunked; at most ``task_rows``.
        solver_rows: Maximum points in a clustering problem solved by a single task.
        broadcast_rows: Maximum rows to broadcast to the executors.
        tile_rows: Points per tile in a distance join of two large tables.
        top_rows: Largest top-N that is computed by merging per-partition rankings.
    """

    task_rows: int = 1_000_000
    block_rows: int = 65_536
    solver_rows: int = 20_000
    broadcast_rows: int = 1_000_000
    tile_rows: int = 16_384
    top_rows: int = 10_000


def get_limits(spark: SparkSession, dimension: int = 1) -> Limits:
    """Return the session's limits for points with ``dimension`` coordinates."""
    scale_factor = -(-dimension // _NOMINAL_DIMENSION)
    values = {}
    for field in fields(Limits):
        value = int(spark.conf.get(CONFIG_PREFIX + field.name, str(field.default)))
        if value < 1:
            raise ValueError(
                f"{CONFIG_PREFIX}{field.name} must be at least 1, got {value}"
            )
        values[field.name] = max(1, value // scale_factor)
    values["block_rows"] = min(values["block_rows"], values["task_rows"])
    return Limits(**values)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a compute-heavy stage should use.

    Adaptive query execution sizes partitions by bytes, and would coalesce a compute-heavy stage
    with a small input into one task. Such stages request this many partitions explicitly.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    # With dynamic allocation, the cluster may have very few cores at this point.
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
