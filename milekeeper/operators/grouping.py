"""Memory-bounded aggregation and partitioning for high-cardinality keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pmod, xxhash64

from milekeeper.operators.sizes import estimated_bytes
from milekeeper.sources.scratch import stage_with_metrics, temporary_staging

# Fraction of rows sampled to estimate the row count and detect hot keys.
SAMPLE_FRACTION = 0.001

_SMALL_BYTES = 8 * 2**20
_ROWS_PER_TASK = 200_000

# Up to this partition threshold, a shuffle writes rows directly to files. Above it, each map task
# buffers its whole split in memory, which is worse than making reduce tasks a few times larger.
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"
_MAX_SCALE_FACTOR = 10

# A key is hot if its row count exceeds both the per-task target and a quarter of the rows per core.
_SPLITS_PER_CORE = 4


def planning_sample(rows: DataFrame) -> DataFrame:
    """Return the sample that `reduce_by_key` uses to plan its partitioning."""
    return rows.sample(fraction=SAMPLE_FRACTION, seed=0)


def task_count(spark: SparkSession, size: float) -> int:
    """Return the number of tasks needed for `size` rows, keeping the rows per task bounded."""
    num_tasks = max(math.ceil(size / _ROWS_PER_TASK), 1)
    bypass_threshold = int(
        spark.sparkContext.getConf().get(_BYPASS_MERGE_THRESHOLD_KEY, "200")
    )
    return min(
        num_tasks, max(bypass_threshold, math.ceil(num_tasks / _MAX_SCALE_FACTOR))
    )


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply `agg_func`, which must aggregate each key independently. Keys must not be collated.

    Spark keeps all of a task's groups in memory and sizes tasks by compressed bytes, so one task
    can hold millions of groups. Large inputs are therefore repartitioned by key first, based on
    their row count. The few hot keys would skew that shuffle, so they are aggregated separately
    without repartitioning.

    `sample` optionally supplies the keys of a `planning_sample` from a cheaper plan than `rows`.
    It affects only the partitioning, never the result.
    """
    if rows.isStreaming or estimated_bytes(rows) <= _SMALL_BYTES:
        return agg_func(rows)
    num_tasks, hot_hashes = _tasks_and_hot_keys(
        planning_sample(rows) if sample is None else sample, keys
    )
    if num_tasks <= 1:
        return agg_func(rows)
    if not hot_hashes:
        return agg_func(rows.repartition(num_tasks, *keys))
    is_hot = xxhash64(*keys).isin(hot_hashes)
    non_hot_result = agg_func(rows.filter(~is_hot).repartition(num_tasks, *keys))
    return non_hot_result.unionByName(agg_func(rows.filter(is_hot)))


def copartition(tables: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Co-partition tables that are unique on `keys` so their join runs in tasks of bounded size.

    Large tables are counted first, so they should be cheap to read twice.
    """
    if sum(map(estimated_bytes, tables)) <= _SMALL_BYTES:
        return list(tables)
    num_tasks = task_count(
        tables[0].sparkSession, sum(table.count() for table in tables)
    )
    return [
        table.repartition(num_tasks, *keys) if num_tasks > 1 else table
        for table in tables
    ]


def repartition_for_write(
    rows: DataFrame, part: Column, like: DataFrame | None = None
) -> DataFrame:
    """Repartition for a write partitioned by `part`, limiting both file count and task size.

    A write task sorts all its rows in memory, and rebalancing sizes tasks by compressed bytes, so
    one task can hold millions of rows. For a large table, each output partition is instead assigned
    a range of row offsets, and the full range is split evenly across tasks. A row's hash sets its
    offset within its partition, so rows that may be identical need a unique ID.

    `like` optionally supplies a cheaper plan to count, with at least as many rows in every
    partition. It affects only which task writes each row.
    """
    like = rows if like is None else like
    partition_hash = xxhash64(part)
    is_large = estimated_bytes(like) > _SMALL_BYTES
    counts = dict(like.groupBy(partition_hash).count().collect()) if is_large else {}
    total_rows = sum(counts.values())
    num_tasks = task_count(rows.sparkSession, total_rows)
    if num_tasks <= 1:
        return rows.withColumn("_part", part).hint("rebalance", "_part").drop("_part")

    # Map lookups are linear scans, so put the largest partitions first.
    keys = sorted(counts, key=counts.get, reverse=True)
    offsets = accumulate(map(counts.get, keys), initial=0)
    ranges_sql = ", ".join(
        f"{k}L, array({start}L, {counts[k]}L)" for k, start in zip(keys, offsets)
    )
    partition_range = expr(f"map({ranges_sql})")[partition_hash]
    row_offset = partition_range[0] + pmod(xxhash64(*rows.columns), partition_range[1])
    return rows.repartitionById(
        num_tasks, (row_offset * num_tasks / total_rows).cast("int")
    )


def _tasks_and_hot_keys(
    sample: DataFrame, keys: Sequence[str]
) -> tuple[int, list[int]]:
    """Estimate the full table's task count and hot key hashes from a sample."""
    spark = sample.sparkSession
    num_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    samples_per_task = _ROWS_PER_TASK * SAMPLE_FRACTION
    with temporary_staging(spark):
        counts = sample.groupBy(xxhash64(*keys).alias("hash")).count()
        counts, (sample_size,) = stage_with_metrics(counts, "coalesce(sum(count), 0)")
        hot_keys = counts.filter(
            col("count") > max(samples_per_task, sample_size / num_splits)
        ).collect()
    return task_count(spark, sample_size / SAMPLE_FRACTION), [
        row.hash for row in hot_keys
    ]
