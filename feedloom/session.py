"""Build a Spark session with the recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Child rows are aggregated into arrays right after a window has sorted them.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    # Capturing a Python call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A feed compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no artifacts, and a per-session class loader slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the plan string after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("feedloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
