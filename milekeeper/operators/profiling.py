"""Column profiling: exact statistics, frequent values and approximate quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    char_length,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from milekeeper.functions.amounts import total
from milekeeper.operators.joins import lookup_join

# The relative rank error of a quantile estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# This many counters keep the frequency error below 0.05% of the row count.
_FREQUENCY_COUNTERS = 6000

# Number of tasks that combine per-partition sketches before the final merge.
_MERGE_TASKS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, maximum length and most frequent value.

    All columns must be strings. They are profiled together in one pass with one large shuffle.
    Ties for the most frequent value resolve to the smallest value.
    """
    unpivoted = df.unpivot([], df.columns, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("copies"))
    # Zero-count placeholder rows keep every column in the result when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("copies")
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("copies").alias("row_count"),
            total("if(value IS NULL, copies, 0)").alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(char_length("value")).alias("max_length"),
            expr(
                f"min_by(value, struct(-copies, value)) {non_null_filter} AS top_value"
            ),
            expr(f"coalesce(max(copies) {non_null_filter}, 0) AS top_count"),
        )
    )


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values whose estimated fraction of the non-null rows is at least `min_support`.

    Makes one pass with a fixed-size frequent-items sketch, so the raw values are never shuffled.
    The error in `estimated_rows` is at most 0.05% of the non-null row count.
    """
    sketches = (
        df.filter(col(column).isNotNull())
        .withColumn("_merge_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("_merge_task")
        .agg(
            expr(f"approx_top_k_accumulate({column}, {_FREQUENCY_COUNTERS}) AS sketch"),
            count("*").alias("cells"),
        )
    )
    merged = f"approx_top_k_combine(sketch, {_FREQUENCY_COUNTERS})"
    # Group by a constant so empty input yields no groups. A global aggregation would still run the
    # sketch merge, which cannot handle empty input.
    return (
        sketches.groupBy(lit("all"))
        .agg(
            expr(
                f"approx_top_k_estimate({merged}, {math.ceil(2 / min_support)}) AS candidates"
            ),
            F.sum("cells").alias("cells"),
        )
        .select(inline("candidates"), "cells")
        .filter(col("count") >= min_support * col("cells"))
        .selectExpr(f"item AS {column}", "count AS estimated_rows")
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the group size `n` and an observed value near each `quantile_pct`, per group.

    A sketch estimates each quantile as a double, without sorting. Doubles cannot represent every
    decimal, so a second pass selects the exact value nearest in rank among those that round to the
    estimate. Rows should have a unique ID so that this pass can salt a large group even if all its
    values are equal.
    """
    df = df.withColumn("_rough", col(value_col).cast("double")).dropna(
        subset=[group_col, value_col]
    )
    quantiles = percentile_approx(
        "_rough", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    estimates = df.groupBy(group_col).agg(
        count("*").alias("n"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("_found"),
    )
    keys = [group_col, "quantile_pct", "n"]
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(asc_nulls_first(value_col))
    )
    nearest_value = (
        f"min({value_col}) FILTER (WHERE _reached * 100 >= n * quantile_pct)"
    )
    return (
        lookup_join(df, estimates, group_col)
        .select("*", explode("_found").alias("quantile_pct", "_estimate"))
        .filter("_rough <= _estimate")
        .groupBy(
            *keys, expr(f"if(_rough = _estimate, {value_col}, NULL)").alias(value_col)
        )
        .count()
        .withColumn("_reached", running_count)
        .groupBy(*keys)
        .agg(expr(f"coalesce({nearest_value}, max({value_col})) AS {value_col}"))
    )
