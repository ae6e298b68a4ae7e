"""Change detection between two versions of a table. Keyed operations require unique keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from milekeeper.operators.grouping import copartition

MERGE_ACTION = "merge_action"
IS_CHANGE = f"{MERGE_ACTION} IN ('inserted', 'updated')"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` by key, replacing matched rows in full.

    `merge_action` is `inserted`, `updated`, `unchanged` (identical in both) or `kept` (only in
    `target`). The comparison is exact and null-safe.
    """
    value_cols = [name for name in source.columns if name not in keys]
    target, source = copartition([target, source], keys)
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        _join_versions(target, source, keys, value_cols, "full")
        .select(
            *keys, coalesce("new", "old").alias("merged"), action.alias(MERGE_ACTION)
        )
        .select(*keys, "merged.*", MERGE_ACTION)
    )


def changed_cells(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per matched key and changed column, with old and new values as strings."""
    value_cols = [name for name in before.columns if name not in keys]
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string(new.{name})" for name in value_cols
    )
    return (
        _join_versions(before, after, keys, value_cols, "inner")
        .selectExpr(
            *keys,
            f"stack({len(value_cols)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def checksum(rows: DataFrame) -> str:
    """Compute an order-independent checksum in one pass, without shuffling the rows.

    Tables with equal checksums hold the same rows, including duplicates, barring a 64-bit hash
    collision.
    """
    # xxhash64 skips nulls, so also hash null flags to distinguish (1, null) from (null, 1).
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in rows.columns)
    digest = f"coalesce(sum(cast(xxhash64({hash_args}) AS decimal(28,0))), 0)"
    return rows.selectExpr(f"concat(count(*), ':', {digest})").first()[0]


def _join_versions(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    how: str,
) -> DataFrame:
    struct_expr = f"struct({', '.join(value_cols)})"
    old = old.selectExpr(*keys, f"{struct_expr} AS old")
    new = new.selectExpr(*keys, f"{struct_expr} AS new")
    return old.join(new, list(keys), how)
