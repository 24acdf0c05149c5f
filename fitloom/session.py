"""SparkSession builder with recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce Python worker communication overhead, which iterative training incurs on every pass.
    "spark.python.unix.domain.socket.enabled": "true",
    # Capturing the Python call site of every column expression takes longer than many small jobs take to run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model jobs compile more stages than the default cache size of 100, many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming feeds keep every delivery ID in state, so the state store must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended defaults."""
    builder = SparkSession.builder.appName("fitloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
