"""Distributed forward fill that avoids sorting the whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, last, max_by, shiftright, when

# Rows are filled in blocks of 2^16 positions, and blocks in groups of 2^24. That leaves at most
# 2^24 groups, so window sizes are bounded for any distribution of the 64-bit positions.
_BLOCK_BITS = (16, 24)


def forward_fill(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Fill each null in `column` with the last preceding non-null value. Leading nulls remain.

    `order_col` must be a unique integer column and may have gaps.
    """
    filled = _with_previous(df, column, order_col, _BLOCK_BITS)
    return filled.withColumn(column, coalesce(column, "_previous")).select(*df.columns)


def _with_previous(
    df: DataFrame, column: str, order_col: str, block_bits: Sequence[int]
) -> DataFrame:
    """Add `_previous`, the last non-null value strictly before the row.

    Each row uses its own block first, then falls back to the value carried over from earlier
    blocks. That is computed recursively on a much smaller table of each block's last value.
    """
    window = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    last_value = last(column, ignorenulls=True)
    if not block_bits:
        return df.withColumn("_previous", last_value.over(window))

    blocks = df.withColumn(
        "_block", shiftright(col(order_col).cast("bigint"), block_bits[0])
    )
    last_per_block = blocks.groupBy(col("_block").alias("_position")).agg(
        max_by(column, when(col(column).isNotNull(), col(order_col))).alias(column)
    )
    carryover = _with_previous(
        last_per_block, column, "_position", block_bits[1:]
    ).selectExpr("_position AS _block", "_previous AS _inherited")
    return (
        blocks.withColumn("_previous", last_value.over(window.partitionBy("_block")))
        .join(carryover, "_block", "left")
        .withColumn("_previous", coalesce("_previous", "_inherited"))
        .drop("_block", "_inherited")
    )
