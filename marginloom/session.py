"""Build a Spark session tuned for this project's jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reports share most of their stages, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_MODE_CONF = {
    "spark.driver.memory": "8g",
    # A small young generation reuses memory pages, avoiding first-touch page faults that are expensive on VMs.
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:InitialRAMPercentage=15 -XX:MetaspaceSize=512m -XX:NewRatio=8"
    ),
    # Read small tables on all cores, and avoid allocating a 64 MB page per operator.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "4m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, otherwise on the spark-submit master."""
    config = dict(_DEFAULT_SPARK_CONF)
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
        config.update(_LOCAL_MODE_CONF)
    config.update(settings or {})
    return SparkSession.builder.appName("marginloom").config(map=config).getOrCreate()
