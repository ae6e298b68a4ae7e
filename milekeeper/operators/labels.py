"""Case- and accent-insensitive grouping of labels.

Collated comparison is slow and prevents hash aggregation, so rows are always pre-aggregated by
exact spelling, and only the few resulting groups are compared under the collation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from milekeeper.functions.labels import normalise_label
from milekeeper.operators.joins import lookup_join


def merge_spellings(
    totals: DataFrame,
    labels: Sequence[str],
    min_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge per-spelling totals into one row per label, keeping each group's minimum spelling.

    All columns are summed except the labels and those in `min_cols` or `max_cols`.
    """
    agg_funcs = dict.fromkeys([*labels, *min_cols], "min") | dict.fromkeys(
        max_cols, "max"
    )
    agg_exprs = [expr(f"{agg_funcs.get(c, 'sum')}({c}) AS {c}") for c in totals.columns]
    group_cols = [normalise_label(label).alias(f"_folded_{label}") for label in labels]
    return totals.groupBy(*group_cols).agg(*agg_exprs).select(*totals.columns)


def standardize_labels(df: DataFrame, vocabulary: DataFrame, *labels: str) -> DataFrame:
    """Replace each label with its standard form: its minimum spelling in `vocabulary`.

    Every spelling in `df` must occur in the same column of `vocabulary`. Nulls are preserved.
    """
    columns = df.columns
    for label in labels:
        min_spelling = F.min(label).over(Window.partitionBy(normalise_label(label)))
        spellings = (
            vocabulary.select(label).distinct().withColumn("_standard", min_spelling)
        )
        df = (
            lookup_join(df, spellings, label)
            .drop(label)
            .withColumnRenamed("_standard", label)
        )
    return df.selectExpr(*columns)


def aggregate_by_standard_label(
    totals: DataFrame,
    vocabulary: DataFrame,
    labels: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum per-spelling totals, grouped by the standardized labels and `extra_keys`."""
    keys = [*labels, *extra_keys]
    sum_exprs = [expr(f"sum({c}) AS {c}") for c in totals.columns if c not in keys]
    return (
        standardize_labels(totals, vocabulary, *labels).groupBy(*keys).agg(*sum_exprs)
    )


def build_spelling_lookup(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Map each spelling in each label column to its standard form, with row counts for both."""
    label_window = Window.partitionBy("column_name", normalise_label("spelling"))
    return (
        df.unpivot([], list(labels), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("spelling_rows"))
        .select(
            "column_name",
            "spelling",
            F.min("spelling").over(label_window).alias("standard_spelling"),
            "spelling_rows",
            F.sum("spelling_rows").over(label_window).alias("label_rows"),
        )
    )
