"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.app.name": "undertone",
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # They also rebuild the same plans every micro-batch; cut that overhead and cache compiled code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``settings`` on top of the defaults."""
    return SparkSession.builder.config(
        map=SESSION_SETTINGS | (settings or {})
    ).getOrCreate()
