"""A SparkSession with the settings these jobs are written for.

Only settings absent from the cluster's Spark configuration are filled in, so site configuration wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, splits skewed partitions and merges
# small ones; the broadcast threshold is the size check behind every unhinted broadcast join.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(app_name: str = "rentscope", **overrides: str) -> SparkSession:
    """The active session, or a new one, with the recommended settings where unset."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in {**RECOMMENDED_SETTINGS, **overrides}.items():
        if key in overrides or _unset(spark, key):
            spark.conf.set(key, value)
    return spark


def _unset(spark: SparkSession, key: str) -> bool:
    return spark.sparkContext.getConf().get(key) is None
