"""Build a SparkSession with the recommended settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation costs more than planning wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Feature jobs generate more classes than the default codegen cache holds, and every fold reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "bagframe", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit`` or ``overrides``."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
