"""SparkSession setup for the CLI and scripts. The library also works with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "keyfold",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Syncs run the same plans repeatedly, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The raw table has two partitions. Writing them concurrently avoids sorting the payloads.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Cached rows are mostly ids and payloads, for which dictionary encoding only adds overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def local_settings(cores: int, memory: str = "6g") -> dict[str, str]:
    """Return local-mode settings. ParallelGC is used because parsing allocates many short-lived objects."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
    }


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one with `settings` overriding the defaults."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()
