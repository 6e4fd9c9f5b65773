"""SparkSession builders with this library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording a Python call site costs about twenty JVM calls for every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full project run generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_cluster_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit``."""
    conf = {**_COMMON_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName("strandloom").config(map=conf).getOrCreate()


def get_local_session(
    cores: int, memory: str = "8g", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_cluster_session({**local_conf, **(extra_conf or {})})
