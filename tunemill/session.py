"""Spark session factories for the CLI and tests. The library works with any session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local jobs are short and spend much of their time compiling generated code. These settings
# improve codegen cache reuse across jobs and keep each task's initial memory allocation small.
_SHORT_JOB_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
}


def command_session() -> SparkSession:
    """Return a session using the ``spark-submit`` master and resources, or else a local session."""
    # spark-submit starts the JVM first and passes its gateway port in this environment variable.
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return local_session()
    return SparkSession.builder.appName("tunemill").config(map=_DEFAULTS).getOrCreate()


def local_session(
    cores: int | None = None,
    memory: str = "4g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a local session with one shuffle partition per core and optional config overrides."""
    cores = cores or os.cpu_count() or 1
    resource_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.appName("tunemill").master(f"local[{cores}]")
    return builder.config(
        map=_DEFAULTS | _SHORT_JOB_SETTINGS | resource_conf | dict(settings or {})
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as overrides, sharing its SparkContext and catalog."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | dict(settings)
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session
