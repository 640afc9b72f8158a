"""A Spark session configured for the mart jobs.

The settings matter at scale more than on one machine:

* adaptive execution re-plans joins from real sizes, coalesces small
  shuffle partitions and splits skewed ones;
* ``shuffle_partitions`` should give shuffle tasks of roughly 100-200 MB:
  about (largest shuffled bytes) / 128 MB, e.g. 8,000 for a 1 TB shuffle;
* ``max_partition_bytes`` bounds the bytes one scan task reads;
* the checkpoint folder must be shared storage every executor can reach,
  because checkpoints and the store's tables are written there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "bimarts",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
    max_partition_bytes: str = "256m",
    master: str | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
