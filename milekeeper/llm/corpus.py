"""Document normalisation and staging helpers shared by all corpus operators.

The *document rules*: `doc_id` is the primary key. Rows with a null `doc_id` are dropped, and
duplicates are resolved by keeping the row whose text sorts last. Null text is treated as an empty
string. Other columns are ignored, so they can have any names and values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from milekeeper.operators.sizes import estimated_bytes
from milekeeper.sources.scratch import stage_with_metrics, temporary_staging

_BROADCAST_ROWS = 2_000_000
_BROADCAST_BYTES = 2**24

_SPARK_SETTINGS = {
    # Each step writes a staging table, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several copies in memory outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap `temporary_staging` with Spark settings for large multi-step jobs, restored on exit."""
    original_conf = {name: spark.conf.get(name) for name in _SPARK_SETTINGS}
    for name, value in _SPARK_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        with temporary_staging(spark) as persist_result:
            yield persist_result
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stage_for_join(df: DataFrame) -> DataFrame:
    """Stage a narrow DataFrame before joining it to document text or skewed data.

    If its measured size is small enough, it is broadcast to avoid shuffling the other side.
    Otherwise both sides use a plain shuffle, which lets adaptive query execution split skewed keys.
    """
    staged_df, (row_count,) = stage_with_metrics(df, "count(*)")
    is_small = (
        row_count <= _BROADCAST_ROWS and estimated_bytes(staged_df) <= _BROADCAST_BYTES
    )
    broadcast_enabled = df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    return broadcast(staged_df) if is_small and broadcast_enabled else staged_df


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the maximum `order_col` value for each non-null key.

    Only the key column is shuffled unless duplicates exist.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys_df = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = stage_for_join(duplicate_keys_df)
    row_struct = struct("*")
    deduplicated_df = (
        df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(
            max_by(row_struct, struct(order_col, xxhash64(to_json(row_struct)))).alias(
                "row"
            )
        )
        .select("row.*")
    )
    return select_columns_like(
        df.join(duplicate_keys_df, key, "left_anti").unionByName(deduplicated_df), df
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, applying the document rules and replacing invalid UTF-8."""
    return deduplicate_by_key(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Hash `doc_id` to a uniform value strictly between 0 and 1, stable across tasks and retries."""
    hash_bits = shiftrightunsigned(xxhash64(lit(salt), lit(seed), "doc_id"), 12)
    return (hash_bits + 0.5) / 2.0**52


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose `doc_id` is in `rejected_df`. Keeps all columns."""
    rejected_ids_df = stage_for_join(rejected_df.select("doc_id"))
    return select_columns_like(
        deduplicate_by_key(docs).join(rejected_ids_df, "doc_id", "left_anti"), docs
    )


def select_columns_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the columns of `reference_df` in order, escaping special characters in their names."""
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))
