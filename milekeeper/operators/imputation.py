"""Imputation of missing amounts with exact group medians, from specific to general tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from milekeeper.operators.joins import lookup_join
from milekeeper.operators.ranks import histogram, with_median

_GIVEN = "given"
_OVERALL = "overall"


def impute_by_medians(
    df: DataFrame,
    column: str,
    tiers: Sequence[str],
    population: DataFrame | None = None,
) -> DataFrame:
    """Impute nulls in a decimal column and record each value's source in `<column>_source`.

    Each null gets the first available group median in `tiers`, falling back to the overall median.
    Each tier's medians include values imputed by earlier tiers, and a tier is skipped where its
    label is null. The source is `given`, a tier name, `overall`, or `none` if no value is
    available. The column's scale increases by one per median to avoid rounding.

    Medians are computed over `population`, which must include `df` and defaults to it.
    """
    fill_values = _compute_fill_values(
        df if population is None else population, column, tiers
    )
    original = col(column)
    source = when(original.isNotNull(), _GIVEN).otherwise(
        coalesce("_source", lit("none"))
    )
    return (
        lookup_join(df.withColumn("_labels", struct(*tiers)), fill_values, "_labels")
        .withColumns({column: coalesce(original, "_fill"), f"{column}_source": source})
        .drop("_labels", "_fill", "_source")
    )


def _compute_fill_values(df: DataFrame, column: str, tiers: Sequence[str]) -> DataFrame:
    """Return the fill value for each label combination that has nulls.

    Nulls with the same labels share a fill value, so the input is scanned only once to build a
    histogram in which each combination's nulls are a single weighted row.
    """
    data_type = df.schema[column].dataType
    extra_scale = len(tiers) + 1
    result_type = (
        f"decimal({data_type.precision + extra_scale}, {data_type.scale + extra_scale})"
    )
    group_cols = [*tiers, _OVERALL]

    value_counts, boundaries = histogram(
        df.withColumn(_OVERALL, lit(True)), group_cols, column
    )
    filled = value_counts.selectExpr(
        *group_cols,
        "weight",
        f"cast({column} AS {result_type}) AS _fill",
        f"if({column} IS NULL, NULL, '{_GIVEN}') AS _source",
    )
    for tier in group_cols:
        filled = with_median(filled, tier, "_fill", boundaries).selectExpr(
            *group_cols,
            "weight",
            f"coalesce(_fill, cast(median AS {result_type})) AS _fill",
            f"coalesce(_source, if(median IS NULL, NULL, '{tier}')) AS _source",
        )
    imputed = filled.filter(f"_source <> '{_GIVEN}'")
    return imputed.select(struct(*tiers).alias("_labels"), "_fill", "_source")
