"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, xxhash64

from milekeeper.operators.joins import lookup_join
from milekeeper.operators.ranks import cut_points, values_at_ranks
from milekeeper.sources.scratch import stage_with_metrics


def stratified_sample(
    df: DataFrame, strata: list[str], key: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) of each stratum's n rows, adding a `weight`.

    The weight is the number of input rows that each sampled row represents. Rows with the lowest
    hashes of their unique 64-bit key are selected. The hash is collision-free for such keys, so the
    sample depends only on the seed and not on the data layout. Only each stratum's hash threshold
    is needed, which avoids a full sort.
    """
    sampling_cols = {"_stratum": struct(*strata), "_ticket": xxhash64(lit(seed), key)}
    hashed, (row_count,) = stage_with_metrics(df.withColumns(sampling_cols), "count(*)")
    sample_size = f"(n + {downsample_factor - 1}) div {downsample_factor}"
    thresholds = values_at_ranks(
        hashed.selectExpr("_stratum", "_ticket", "1 AS weight"),
        "_stratum",
        "_ticket",
        {"_last": sample_size},
        cut_points(hashed, "_ticket", row_count),
    )
    return (
        lookup_join(hashed, thresholds, "_stratum")
        .filter("_ticket <= _last")
        .selectExpr(*df.columns, f"n / ({sample_size}) AS weight")
    )
