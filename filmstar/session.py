"""SparkSession setup for running the library locally. On a cluster, supply your own session."""

from pyspark.sql import SparkSession

# Small runs consist of many short stages, so these settings reduce per-stage startup overhead.
_LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int, settings: dict[str, str] | None = None) -> SparkSession:
    """Return a local session with one shuffle partition per core; ``settings`` override defaults."""
    defaults = _LOCAL_SETTINGS | {"spark.sql.shuffle.partitions": str(cores)}
    builder = SparkSession.builder.master(f"local[{cores}]").appName("filmstar")
    return builder.config(map=defaults | (settings or {})).getOrCreate()
