"""Spark session setup for the CLI. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that logs only errors and cleans up unreferenced checkpoints.

    The master, memory and checkpoint directory come from ``spark-submit`` or from ``settings``.
    """
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Iterative jobs rerun the same plans; the next two settings let them reuse compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
