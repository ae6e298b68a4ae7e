"""Joins that handle skewed keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from milekeeper.operators.sizes import fits_broadcast
from milekeeper.sources.scratch import stage

# A key is hot once it exceeds one split (a quarter of a partition). Salts are hash-partitioned, so
# each split needs many salts to fill the partitions evenly.
_SPLITS_PER_PARTITION = 4
_SALTS_PER_SPLIT = 32

# Limit the number of hot keys. Milder skew is left to adaptive query execution.
_MAX_SPLITS = 10_000
_MIN_SPLIT_ROWS = 50


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a derived lookup table with one row per key.

    Spark estimates a derived table to be as large as its inputs, even if it has only a few rows.
    Unless the estimate is already small enough to broadcast, the lookup is staged to get its size.
    """
    return skew_join(df, lookup if fits_broadcast(lookup) else stage(lookup), key, how)


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti join, spreading the hot keys of `left` across tasks.

    If `right` fits the session's broadcast threshold, it is broadcast and `left` is not shuffled.
    Otherwise, each hot key is salted in proportion to its row count, and its rows in `right` are
    replicated for every salt. The salt is a hash of the whole row so that task retries are
    deterministic; rows that may be identical should have a unique ID. The join key must not be
    collated.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), key, how)

    salts_by_hash = _hot_key_salt_counts(left, key)
    if not salts_by_hash:
        return left.join(right, key, how)

    key_hash = xxhash64(key)
    salt_counts = map_from_arrays(
        lit(list(salts_by_hash)), lit(list(salts_by_hash.values()))
    )
    num_salts = when(
        key_hash.isin(list(salts_by_hash)), salt_counts[key_hash]
    ).otherwise(1)
    salted = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _hot_key_salt_counts(df: DataFrame, key: str) -> dict[int, int]:
    """Map each hot key's hash to its number of salts.

    A frequent-items sketch finds candidate keys, which are then confirmed with exact counts.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(_SPLITS_PER_PARTITION * num_partitions, _MAX_SPLITS)
    hashes = df.select(xxhash64(key).alias("hash"))
    candidates = hashes.freqItems(["hash"], 1 / num_splits).first()[0]
    if not candidates:
        return {}
    candidate_hash = expr(
        f"if(hash IN ({', '.join(f'{h}L' for h in candidates)}), hash, NULL)"
    )
    counts = dict(hashes.groupBy(candidate_hash).count().collect())
    rows_per_split = max(sum(counts.values()) / num_splits, _MIN_SPLIT_ROWS)
    counts.pop(None, None)
    return {
        key_hash: math.ceil(_SALTS_PER_SPLIT * count / rows_per_split)
        for key_hash, count in counts.items()
        if count > rows_per_split
    }


def anti_join_aggregated(
    aggregated: DataFrame, right: DataFrame, key: str
) -> DataFrame:
    """Anti join a DataFrame just aggregated by `key` against `right`, which is unique on `key`.

    Uses a left join and a null filter, because Spark may push a native anti join below the
    aggregation, where it would shuffle every input row by its skewed key.
    """
    right_keys = right.selectExpr(key, "true AS _known")
    return (
        aggregated.join(right_keys, key, "left").filter("_known IS NULL").drop("_known")
    )


def flag_orphans(
    df: DataFrame, parents: DataFrame, key: str, row_keys: DataFrame | None = None
) -> DataFrame:
    """Add `is_orphan`, which is true where a row's non-null key has no match in `parents`.

    `parents` must be unique on `key`. If it is too large to broadcast, only the distinct keys are
    shuffled against it, and `df` is then joined to the unmatched keys, which are usually few.
    `row_keys` optionally supplies the keys of `df` from a cheaper plan.
    """
    parents = parents.select(key)
    if fits_broadcast(parents):
        joined = df.join(
            broadcast(parents.withColumn("_known", lit(True))), key, "left"
        )
        is_orphan = col(key).isNotNull() & col("_known").isNull()
        return joined.withColumn("is_orphan", is_orphan).drop("_known")

    distinct_keys = (
        (df if row_keys is None else row_keys).select(key).dropna().distinct()
    )
    orphans = anti_join_aggregated(distinct_keys, parents, key).withColumn(
        "is_orphan", lit(True)
    )
    return lookup_join(df, orphans, key).fillna({"is_orphan": False})
