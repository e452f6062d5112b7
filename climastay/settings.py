"""Session settings sized for the input: shuffle partitions, file splits, skew and state handling."""

from __future__ import annotations

import math

MB = 1024 * 1024

# Bytes of input per initial shuffle partition; adaptive execution coalesces smaller ones.
TARGET_SHUFFLE_BYTES = 256 * MB
# Largest split of a Parquet file read by one task.
MAX_SPLIT_BYTES = 256 * MB


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` on ``total_cores`` executor cores.

    The initial shuffle partition count covers the largest shuffle (a near-full
    shuffle of the daily feed, as in deduplication) at about 256 MB per partition and
    never falls below three waves of tasks; adaptive execution then coalesces the
    small shuffles (rollups of station-months) and splits skewed join partitions.
    Streaming state lives in RocksDB, which keeps large state off the JVM heap.
    """
    partitions = max(3 * total_cores, math.ceil(input_bytes / TARGET_SHUFFLE_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
