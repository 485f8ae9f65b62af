"""A SparkSession set up for panel jobs at scale.

The jobs never change session settings themselves; this builder is where a deployment states
them. Shuffle partitions are sized so that each holds about ``target_partition_bytes`` of input,
adaptive execution coalesces small ones and splits skewed joins, and scans split files at the
same size, so partitions fit executor memory whatever the scale.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

PARTITION_BYTES = 256 * 1024 * 1024

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_partition_bytes: int = PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """Shuffle partitions so that each holds about ``target_partition_bytes`` of input."""
    return max(minimum, math.ceil(input_bytes / target_partition_bytes))


def build_session(app: str = "panelfill", checkpoint_dir: str | None = None, master: str | None = None,
                  input_bytes: int | None = None, target_partition_bytes: int = PARTITION_BYTES) -> SparkSession:
    """A session with the settings above; ``checkpoint_dir`` must be a folder all executors share.

    With ``input_bytes`` (the size of the delivered tables) the shuffle partition count is sized
    from it; otherwise adaptive execution starts from Spark's default and coalesces.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    size = str(target_partition_bytes)
    builder = (builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
               .config("spark.sql.files.maxPartitionBytes", size))
    if input_bytes is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes,
                                                                                             target_partition_bytes)))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
