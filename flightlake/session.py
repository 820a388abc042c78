"""A Spark session configured the way the jobs expect it."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC clock, adaptive execution (runtime broadcast
# of small join sides, partition coalescing, skew-join splitting).
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "flightlake", extra=None):
    builder = SparkSession.builder.master(master).appName(app)
    conf = {**DEFAULTS, "spark.ui.enabled": "false"}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
