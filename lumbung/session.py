"""Spark session settings the jobs are tuned for.

On a cluster, pass these through ``spark-submit --conf`` (or the cluster's
defaults) instead; ``local_session`` is for running the jobs on one machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed join
    # partitions, and turn sort-merge joins into broadcast joins when a side
    # turns out small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after coalescing; size the initial
    # spark.sql.shuffle.partitions to the data (about input bytes / 200 MB).
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "lumbung") -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
