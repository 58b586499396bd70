"""Create a Spark session with the recommended settings. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split join partitions skewed by a hot patient or encounter key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoints contain note fragments, so delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use JVM case mappings to avoid spending several seconds building ICU tables on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column slows down planning significantly.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many similar stages. These two settings let them reuse generated code without recompiling.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "chartsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings and any overrides in ``settings``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
