"""A session configured for the library's jobs.

Production jobs normally get their session from the cluster; this helper is
for command-line use and local runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "stowage") -> SparkSession:
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, executor_cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES
                   ) -> dict[str, str]:
    """Spark settings sized for jobs reading ``input_bytes`` on ``executor_cores`` cores in total.

    Shuffles start with about one partition per ``target_partition_bytes`` of
    input (at least two per core) and adaptive execution merges small ones
    and splits skewed ones; scans read splits of the same size.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }
