"""SparkSession setup tuned for these jobs. The library also works with any other session."""

import os

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages can be several hundred KB each, so the default batch size of 4096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Settings for local runs launched with `python` rather than `spark-submit`.
STANDALONE_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


def get_session(app_name: str = "partdemand") -> SparkSession:
    """Return the active session as is, or create one. `spark-submit` settings take precedence."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name)
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    spark = builder.config(
        map={} if is_spark_submit else STANDALONE_CONFIG
    ).getOrCreate()
    for key, value in SPARK_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
