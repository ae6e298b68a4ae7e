"""Helpers for aggregating DataFrames and combining results in long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct


def aggregate(rows: DataFrame, by: Iterable[str], **aggregates: str) -> DataFrame:
    """Group and aggregate using SQL expressions, aliasing each aggregate to its keyword."""
    agg_exprs = [
        expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*[expr(key) for key in by]).agg(*agg_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_to_long(
    rows: DataFrame, aggregates: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute the named aggregates in one pass and return a row for each, in the given order."""
    pairs = [
        struct(lit(name).alias(name_col), agg_expr.alias(value_col))
        for name, agg_expr in aggregates.items()
    ]
    return rows.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
