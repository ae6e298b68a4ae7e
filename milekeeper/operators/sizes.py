"""Join and partitioning strategies based on Spark's query plan size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Below the minimum, parsing in one task is faster than repartitioning. Above the maximum, Spark
# splits Parquet input automatically.
_REPARTITION_MIN_BYTES = 900_000
_REPARTITION_MAX_BYTES = 16 * 2**20
_REPARTITION_TASKS = 32


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, otherwise derived from it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the threshold; otherwise return it unchanged."""
    return rows.hint("broadcast") if fits_broadcast(rows) else rows


def shuffle_hash_if_large(unique_keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which sorts neither side, if the keys cannot be broadcast."""
    return (
        unique_keys if fits_broadcast(unique_keys) else unique_keys.hint("shuffle_hash")
    )


def repartition_small_scan(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan whose files are too few and too small to use the available cores.

    A few compressed megabytes can take seconds to parse. Large inputs are returned unchanged.
    Partitioning by a unique key avoids the sort that round-robin partitioning needs to be
    deterministic on retries.
    """
    size_bytes = estimated_bytes(scan)
    if not _REPARTITION_MIN_BYTES <= size_bytes <= _REPARTITION_MAX_BYTES:
        return scan
    num_tasks = min(
        scan.sparkSession.sparkContext.defaultParallelism, _REPARTITION_TASKS
    )
    return (
        scan.repartition(num_tasks, *keys)
        if len(scan.inputFiles()) * 2 < num_tasks
        else scan
    )
