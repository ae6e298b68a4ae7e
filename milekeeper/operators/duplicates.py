"""Deduplicate and aggregate by key. Hot keys are reduced before the shuffle to avoid skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    try_sum,
    when,
)

from milekeeper.functions.amounts import (
    short_name,
    to_compact_decimal,
    sum_split_amounts,
)
from milekeeper.functions.cells import WIDE_NUMBER_TYPE
from milekeeper.functions.labels import normalise_label
from milekeeper.operators.grouping import reduce_by_key
from milekeeper.operators.joins import lookup_join


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_col`. Null keys compare equal."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order_col).alias("_first")
    )
    return first_rows.selectExpr(
        *[name if name in keys else f"_first.`{name}`" for name in df.columns]
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    among: Column | None = None,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add `is_repeat`: true for each row that `keep_first` would drop.

    Only rows matching the `among` predicate are considered. Keys listed in `labels` are compared
    ignoring case and accents. The input is joined only to the duplicate keys, usually a small set.
    """
    is_eligible = lit(True) if among is None else among
    agg_exprs = [F.min(order_col).alias("_first"), count("*").alias("_rows")]
    key_stats = reduce_by_key(
        df.filter(is_eligible),
        keys,
        lambda subset: subset.groupBy(*keys).agg(*agg_exprs),
    )
    if labels:
        key_window = Window.partitionBy(
            *[normalise_label(key) if key in labels else key for key in keys]
        )
        key_stats = key_stats.withColumns(
            {
                "_first": F.min("_first").over(key_window),
                "_rows": F.sum("_rows").over(key_window),
            }
        )
    duplicate_keys = key_stats.filter("_rows > 1").select(
        struct(*keys).alias("_key"), "_first"
    )
    is_duplicate = coalesce(is_eligible & (col(order_col) > col("_first")), lit(False))
    return (
        lookup_join(df.withColumn("_key", struct(*keys)), duplicate_keys, "_key")
        .withColumn("is_repeat", is_duplicate)
        .drop("_key", "_first")
    )


def collapse_to_grain(
    df: DataFrame,
    keys: Sequence[str],
    amount_cols: Sequence[str],
    extra_aggs: Sequence[Column] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Aggregate to one row per key with the exact sum of each amount, including duplicate rows.

    A sum is null if it has no values or overflows. `extra_aggs` are additional aggregates over
    non-amount columns. `sample` is passed to `reduce_by_key`. An amount's compact decimal part may
    already be split into the column given by `short_name`.
    """
    dtypes = dict(df.dtypes)
    compact_names = {
        name: short_name(name)
        for name in amount_cols
        if dtypes.get(name) == WIDE_NUMBER_TYPE
    }
    unsplit_cols = {
        name: compact
        for name, compact in compact_names.items()
        if compact not in dtypes
    }
    split_df = df.withColumns(
        {
            compact: to_compact_decimal(f"`{name}`")
            for name, compact in unsplit_cols.items()
        }
    ).withColumns(
        {
            name: when(isnull(compact), col(name))
            for name, compact in unsplit_cols.items()
        }
    )
    if compact_names:
        # A wide decimal takes 24 bytes of a shuffled row even if it is null; a null struct takes 8.
        wide_values = when(coalesce(*compact_names).isNotNull(), struct(*compact_names))
        split_df = split_df.withColumn("_rest", wide_values).drop(*compact_names)
    sums = {name: try_sum(name) for name in amount_cols}
    sums |= {
        name: sum_split_amounts(f"`{compact_names[name]}`", f"_rest.`{name}`")
        for name in compact_names
    }
    agg_exprs = [
        *extra_aggs,
        *[sum_expr.alias(name) for name, sum_expr in sums.items()],
    ]
    return reduce_by_key(
        split_df, keys, lambda subset: subset.groupBy(*keys).agg(*agg_exprs), sample
    )
