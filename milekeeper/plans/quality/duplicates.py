"""Reports on duplicates in the raw extract and how cleaning resolves them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from milekeeper.functions.amounts import EXACT_TOTAL_TYPE, total
from milekeeper.operators.constraints import LOADED, validation_outcome
from milekeeper.operators.grouping import reduce_by_key
from milekeeper.operators.labels import merge_spellings
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.cleaning.activity import (
    IS_KEYED,
    activity_records,
    sample_activity_keys,
)
from milekeeper.plans.cleaning.dictionary import distinct_entries
from milekeeper.plans.cleaning.members import is_complete, member_records
from milekeeper.schema import ACTIVITY, DICTIONARY, LOYALTY, MEASURES, MEMBER, ROW_ID
from milekeeper.sources.csv import NULL_TOKEN


def duplicate_members(raw_df: DataFrame) -> DataFrame:
    """Return the version count, conflicting columns and retained row of each duplicate member key.

    Exact duplicates are collapsed first. A column then conflicts if its min and max differ or it
    is null in only some versions, which avoids collecting each member's values into a list.
    """
    versions = (
        member_records(raw_df)
        .filter(f"{MEMBER} IS NOT NULL")
        .groupBy(*LOYALTY.columns)
        .agg(count("*").alias("copies"), F.min(ROW_ID).alias(ROW_ID))
    )
    conflicts_sql = ", ".join(
        f"if(min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(LOYALTY.attributes)
    )
    return (
        versions.groupBy(MEMBER)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            expr(f"concat_ws(',', {conflicts_sql})").alias("conflicting_columns"),
            F.min(when(is_complete(), col(ROW_ID))).alias("kept_row_id"),
        )
        .filter("row_count > 1")
    )


def dictionary_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return dictionary keys with multiple cleaned entries, only one of which can be loaded.

    Cleaning removes only exact duplicates, but the table's key is case- and accent-insensitive.
    Entries that fail load validation cannot cause a key conflict and are excluded.
    """
    entries = distinct_entries(raw_df).replace(NULL_TOKEN, None)
    entries = entries.filter(validation_outcome(DICTIONARY) == LOADED)
    stats_by_spelling = aggregate(
        entries,
        DICTIONARY.key,
        entry_count="count(*)",
        first_row_id=f"min({ROW_ID})",
        lowest="min(description)",
        highest="max(description)",
    )
    return (
        merge_spellings(
            stats_by_spelling, DICTIONARY.key, ["first_row_id", "lowest"], ["highest"]
        )
        .filter("entry_count > 1")
        .withColumn("descriptions_differ", expr("lowest <> highest"))
        .drop("lowest", "highest")
    )


def duplicate_activity(raw_df: DataFrame) -> DataFrame:
    """Return member-months with multiple rows, and the count and distance of exact duplicates."""
    # Multiply the integer and fractional parts separately: a single product would exceed 38 digits
    # of precision, and Spark would reduce the scale to fit.
    distance_sql = (
        "cast(floor(distance) * copies AS decimal(27,0)) + distance % 1 * copies"
    )
    duplicate_distance = total(
        f"if(copies > 0 AND distance > 0, {distance_sql}, NULL)", EXACT_TOTAL_TYPE
    )

    def count_duplicates(records: DataFrame) -> DataFrame:
        return (
            records.groupBy(*ACTIVITY.columns)
            .agg(expr("count(*) - 1 AS copies"))
            .groupBy(*ACTIVITY.key)
            .agg(
                expr("sum(copies + 1) AS row_count"),
                F.sum("copies").alias("copy_count"),
                duplicate_distance.alias("copied_distance"),
            )
            .filter("row_count > 1")
        )

    keyed_df = activity_records(raw_df, *MEASURES).filter(IS_KEYED)
    return reduce_by_key(
        keyed_df, ACTIVITY.key, count_duplicates, sample_activity_keys(raw_df)
    )
