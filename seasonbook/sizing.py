"""Session settings sized from the data a run reads.

Spark's defaults (200 shuffle partitions, 128 MiB file splits) suit neither
a laptop nor a thousand executors.  These helpers size shuffle partitions
from the bytes a run reads, keep adaptive execution on so partitions are
coalesced and skewed joins split at run time, and leave the broadcast
threshold to a measured bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import SparkSession

from seasonbook.sources.tables import SEASON_TABLES, table_path

MIB = 1024 * 1024
# Bytes of input per shuffle partition to aim for; adaptive execution merges
# smaller partitions and splits skewed ones around this size.
TARGET_PARTITION_BYTES = 128 * MIB


PARTITIONS_PER_CORE = 4


def input_bytes(spark: SparkSession, folder: str, tables: Iterable[str] = SEASON_TABLES) -> int:
    """Total stored size of ``tables`` in ``folder``, from file system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return int(total)


def recommended_settings(total_input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a run reading ``total_input_bytes`` on ``total_cores`` executor cores.

    Shuffle partitions: enough for about ``TARGET_PARTITION_BYTES`` of input
    each, at least one per core so every core has work, and a few per core at
    most: Spark's driver tracks a block per map task and partition.  Streaming state
    keeps the count it starts with, so small inputs should not start with
    more partitions than cores.
    """
    wanted = math.ceil(total_input_bytes / TARGET_PARTITION_BYTES)
    partitions = max(total_cores, min(wanted, PARTITIONS_PER_CORE * total_cores))
    target = f"{TARGET_PARTITION_BYTES // MIB}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": target,
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on an existing session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
