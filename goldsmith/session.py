"""Session settings sized for the data a run will read.

Spark's defaults (200 shuffle partitions, 128 MiB file splits) fit neither a
laptop nor a cluster reading tens of terabytes. ``scale_settings`` derives
them from the expected input size and core count:

* shuffle partitions so each holds about ``target_partition_bytes`` of the
  input, with adaptive execution coalescing small ones toward that size at
  runtime and splitting skewed ones in joins;
* file splits no larger than the target, so every scan task fits in memory;
* the RocksDB state store for streaming state, which keeps state off the JVM
  heap, with changelog checkpoints so each micro-batch uploads only changes.
  A streaming job keeps the shuffle-partition count of its first run in its
  checkpoint, so size it for the state the job will grow to;
* no capture of the Python call site for every column expression: building a
  large plan is then about a third faster, at the price of error messages
  that no longer name the Python line. It must be set when the session is
  built, before the first expression is created.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` of input on ``cores`` cores."""
    partitions = max(2 * cores, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(target_partition_bytes, 512 * MIB)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def build_session(app_name: str, input_bytes: int, cores: int, master: str | None = None) -> SparkSession:
    """A session with ``scale_settings`` applied; other settings come from the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in scale_settings(input_bytes, cores).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
