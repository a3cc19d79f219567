"""A persistable clustering model that flags new points outside its radius as outliers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reachwise.operators.kcenter import two_round_kcenter
from reachwise.operators.nearest import nearest_center
from reachwise.sources.tables import write_table

_MODEL_SCHEMA = (
    "center_rank int, point_id bigint, coords array<double>, threshold double"
)


@dataclass(frozen=True)
class CoverModel:
    """Cluster centers and the distance ``threshold`` within which they cover training inliers."""

    centers: DataFrame
    threshold: float

    @classmethod
    def fit(cls, points: DataFrame, k: int, z: int, num_shards: int) -> "CoverModel":
        """Fit the centers with two-round clustering and use its objective as the threshold."""
        clustering = two_round_kcenter(points, k, z, num_shards)
        return cls(clustering.centers, clustering.objective(points, z))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CoverModel":
        """Read a model written by :meth:`save`."""
        stored = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        return cls(stored.drop("threshold"), stored.first().threshold)

    def save(self, path: str) -> None:
        """Write the model as a single Parquet table."""
        write_table(
            self.centers.withColumn("threshold", lit(self.threshold)).coalesce(1), path
        )

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``center_rank``, ``distance``, ``threshold`` and ``is_outlier`` to each point."""
        return nearest_center(points, self.centers, "center_rank").withColumns(
            {
                "threshold": lit(self.threshold),
                "is_outlier": col("distance") > self.threshold,
            }
        )
