"""Exact ranks and order statistics over groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from milekeeper.operators.joins import skew_join, lookup_join
from milekeeper.operators.sizes import broadcast_if_small
from milekeeper.sources.scratch import stage, stage_with_metrics

# Target number of distinct values to sort per task.
VALUES_PER_TASK = 500_000
_MIN_BANDS, _MAX_BANDS = 64, 10_000

_MEDIAN_RANKS = {"_low": "(n + 1) div 2", "_high": "n div 2 + 1"}

# `monotonically_increasing_id` stores the row offset in this many bits, below the partition ID.
POSITION_BITS = 33


def histogram(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> tuple[DataFrame, list[float]]:
    """Return staged row counts (`weight`) per group and value, along with their `cut_points`."""
    value_counts = rows.groupBy(*group_cols, value_col).agg(count("*").alias("weight"))
    value_counts, (size,) = stage_with_metrics(value_counts, "count(*)")
    return value_counts, cut_points(value_counts, value_col, size)


def cut_points(rows: DataFrame, value_col: str, size: int) -> list[float]:
    """Return boundaries that split `size` rows into buckets small enough to sort in one task.

    Returns an empty list if the rows already fit in one task. The boundaries are approximate and
    affect only load balancing, never the result.
    """
    if size <= VALUES_PER_TASK:
        return []
    num_buckets = min(max(math.ceil(size / VALUES_PER_TASK), _MIN_BANDS), _MAX_BANDS)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return sorted(
        set(rows.approxQuantile(value_col, probabilities, 0.25 / num_buckets))
    )


def values_at_ranks(
    value_counts: DataFrame,
    group_col: str,
    value_col: str,
    ranks: Mapping[str, str],
    boundaries: Sequence[float],
) -> DataFrame:
    """Return one row per group with its size `n` and the exact value at each named rank.

    Each input row represents `weight` occurrences of a non-null value. Ranks are SQL expressions
    over `n`, 1-based and in ascending order. If `boundaries` is non-empty, rows are first counted
    per bucket, and only the buckets containing a requested rank are sorted.
    """
    if boundaries:
        candidates = _filter_to_rank_buckets(
            value_counts, group_col, value_col, ranks, boundaries
        )
        partition_cols = [group_col, "_band"]
    else:
        group_size = F.sum("weight").over(Window.partitionBy(group_col))
        candidates = value_counts.withColumns({"n": group_size, "_before": lit(0)})
        partition_cols = [group_col]

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    agg_exprs = [
        expr(f"min({value_col}) FILTER (WHERE _reached >= {rank}) AS {name}")
        for name, rank in ranks.items()
    ]
    return (
        candidates.withColumn(
            "_reached", col("_before") + F.sum("weight").over(running_window)
        )
        .groupBy(group_col, "n")
        .agg(*agg_exprs)
    )


def with_median(
    value_counts: DataFrame, group_col: str, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add the exact `median` of each row's group, ignoring nulls. Null groups get a null median.

    Empty `boundaries` means the table is small, so window functions compute the median in one
    shuffle instead of using `values_at_ranks` and a join.
    """
    if boundaries:
        non_null = value_counts.dropna(subset=[group_col, value_col])
        middle_values = values_at_ranks(
            non_null, group_col, value_col, _MEDIAN_RANKS, boundaries
        )
        medians = stage(
            middle_values.selectExpr(group_col, "(_low + _high) * 0.5 AS median")
        )
        return skew_join(value_counts, medians, group_col)

    weight = f"if({value_col} IS NULL OR {group_col} IS NULL, NULL, weight)"
    running_window = (
        f"PARTITION BY {group_col} ORDER BY {value_col} ROWS UNBOUNDED PRECEDING"
    )
    low, high = (
        f"min(if(_reached >= {rank}, {value_col}, NULL)) OVER (PARTITION BY {group_col})"
        for rank in _MEDIAN_RANKS.values()
    )
    return value_counts.selectExpr(
        "*",
        f"sum({weight}) OVER ({running_window}) AS _reached",
        f"sum({weight}) OVER (PARTITION BY {group_col}) AS n",
    ).selectExpr(*value_counts.columns, f"({low} + {high}) * 0.5 AS median")


def with_position(rows: DataFrame, *order) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based global `position`, along with the row count.

    `order` must define a total ordering. The sort is distributed: rows are numbered within each
    partition, then shifted using an offset table with one row per partition.
    """
    numbered, (row_count,) = stage_with_metrics(
        rows.orderBy(*order).withColumn("_id", monotonically_increasing_id()),
        "count(*)",
    )
    numbered = numbered.withColumn("_partition", shiftright("_id", POSITION_BITS))
    last_position = F.sum(count("*")).over(Window.orderBy("_partition"))
    offsets = numbered.groupBy("_partition").agg(
        (last_position - F.max("_id")).alias("_shift")
    )
    with_offsets = numbered.join(broadcast_if_small(stage(offsets)), "_partition")
    return with_offsets.selectExpr(*rows.columns, "_id + _shift AS position"), row_count


def _filter_to_rank_buckets(
    value_counts: DataFrame,
    group_col: str,
    value_col: str,
    ranks: Mapping[str, str],
    boundaries: Sequence[float],
) -> DataFrame:
    """Keep the buckets containing a requested rank, adding the group size and preceding weight."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=value_col, outputCol="_band"
    )
    bucketed = bucketizer.transform(value_counts).selectExpr(
        f"struct({group_col}, int(_band) AS _band) AS _cell", value_col, "weight"
    )
    group_window = Window.partitionBy(f"_cell.{group_col}")
    contains_rank = " OR ".join(
        f"({r}) BETWEEN _before + 1 AND _through" for r in ranks.values()
    )
    target_buckets = (
        bucketed.groupBy("_cell")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("n", F.sum("weight").over(group_window))
        .withColumn(
            "_through", F.sum("weight").over(group_window.orderBy("_cell._band"))
        )
        .withColumn("_before", expr("_through - weight"))
        .filter(contains_rank)
        .select("_cell", "n", "_before")
    )
    return (
        lookup_join(bucketed, target_buckets, "_cell", "inner")
        .select("_cell.*", "n", "_before", value_col, "weight")
        .groupBy(group_col, "_band", "n", "_before", value_col)
        .agg(F.sum("weight").alias("weight"))
    )
