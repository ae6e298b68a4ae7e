"""Entry points for running data quality jobs on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from milekeeper.operators import constraints, profiling
from milekeeper.operators.changes import changed_cells
from milekeeper.operators.conversion import clean_strings
from milekeeper.operators.drift import column_drift
from milekeeper.operators.labels import build_spelling_lookup
from milekeeper.operators.reshape import union_with_label
from milekeeper.plans.cleaning.activity import (
    activity_records,
    clean_activity,
    parse_activity,
    keep_negative_candidates,
)
from milekeeper.plans.cleaning.calendar import calendar_records
from milekeeper.plans.cleaning.dictionary import dictionary_records
from milekeeper.plans.cleaning.members import (
    SALARY_TIERS,
    clean_member_keys,
    clean_members,
    known_salaries,
    member_records,
    parse_members,
)
from milekeeper.plans.quality import anomalies, duplicates, reconciliation, rejections
from milekeeper.schema import (
    ACTIVITY,
    CALENDAR,
    DICTIONARY,
    LOYALTY,
    MEASURES,
    MEMBER,
    ROW_ID,
    Table,
)
from milekeeper.session import run_concurrently
from milekeeper.sources.store import output_store, publish_table
from milekeeper.sources.tables import read_loaded, read_table, read_tables

_LABELS = [name for name in LOYALTY.texts if name != "postal_code"]

# Midway between the row frequency that must be reported (0.5%) and one that must not be (0.4%).
_HEAVY_HITTER_SHARE = 0.0045

_RECORD_SOURCES = {
    LOYALTY: ("raw_members", member_records),
    ACTIVITY: ("raw_activity", lambda raw_df: activity_records(raw_df, *MEASURES)),
    CALENDAR: ("raw_calendar", calendar_records),
    DICTIONARY: ("raw_dictionary", dictionary_records),
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable values in each required column before cleaning."""
    return _run_check(
        constraints.count_missing_values,
        _read_typed_records(spark, data_dir, *_RECORD_SOURCES),
    )


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a negative amount or a cancellation date before enrollment."""
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    records = {
        LOYALTY: member_records(raw_members),
        ACTIVITY: activity_records(
            keep_negative_candidates(raw_activity), ROW_ID, *MEASURES
        ),
    }
    return _run_check(constraints.count_failed_checks, records)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that exceed their column's length limit or numeric range before cleaning."""
    records = _read_typed_records(spark, data_dir, LOYALTY, ACTIVITY, DICTIONARY)
    return _run_check(constraints.count_exceeded_bounds, records)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and duplicate primary keys in each table before cleaning."""
    read_raw = partial(read_table, spark, data_dir)
    keys = {
        LOYALTY: parse_members(read_raw("raw_members").select(MEMBER)),
        ACTIVITY: activity_records(read_raw("raw_activity")),
        CALENDAR: calendar_records(read_raw("raw_calendar")),
        DICTIONARY: dictionary_records(read_raw("raw_dictionary")),
    }
    return _run_check(constraints.count_key_conflicts, keys)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check activity-to-member foreign keys: raw to raw, raw to loaded and loaded to loaded."""
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    members, activity = read_loaded(spark, data_dir)
    loaded_parents = {"loaded_members": members}
    raw_parents = {"raw_members": parse_members(raw_members.select(MEMBER))}
    raw_activity_keys = parse_activity(raw_activity.select(MEMBER))
    orphan_counts = {
        "raw_activity": constraints.count_orphans(
            raw_activity_keys, raw_parents | loaded_parents, MEMBER
        ),
        "loaded_activity": constraints.count_orphans(activity, loaded_parents, MEMBER),
    }
    return union_with_label(orphan_counts, "child_table")


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the raw rows that cleaning drops from each table and return their IDs and reasons."""
    read_raw = partial(read_table, spark, data_dir)
    raw_members = read_raw("raw_members")
    rejection_queries = {
        LOYALTY.name: lambda: rejections.rejected_members(raw_members),
        ACTIVITY.name: lambda: rejections.rejected_activity(
            read_raw("raw_activity"), clean_member_keys(raw_members)
        ),
        CALENDAR.name: lambda: rejections.rejected_calendar(read_raw("raw_calendar")),
        DICTIONARY.name: lambda: rejections.rejected_dictionary(
            read_raw("raw_dictionary")
        ),
    }
    store = output_store(spark, output)

    def quarantine(name: str) -> DataFrame:
        return store.write(f"rejected_{name}", rejection_queries[name]()).select(
            ROW_ID, "reason"
        )

    rejected_dfs = run_concurrently(
        spark, *[partial(quarantine, name) for name in rejection_queries]
    )
    store.publish()
    return union_with_label(dict(zip(rejection_queries, rejected_dfs)), "table_name")


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member keys that have activity but no matching cleaned member, with the reason."""
    return reconciliation.find_orphans(
        *read_tables(spark, data_dir, "raw_members", "raw_activity")
    )


def activity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals that reconcile raw and cleaned flights, distance, points and cost."""
    raw_dfs = read_tables(spark, data_dir, "raw_members", "raw_activity")
    return reconciliation.reconcile_activity(*raw_dfs)


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members with multiple raw records, their conflicting columns and the retained row."""
    return duplicates.duplicate_members(read_table(spark, data_dir, "raw_members"))


def duplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member-months with multiple raw rows and the distance added by exact duplicates."""
    return duplicates.duplicate_activity(read_table(spark, data_dir, "raw_activity"))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fields that still have multiple data dictionary entries after cleaning."""
    return duplicates.dictionary_conflicts(
        read_table(spark, data_dir, "raw_dictionary")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, length and mode of each raw member and activity column."""
    profiles = {
        name: profiling.profile_columns(
            clean_strings(read_table(spark, data_dir, name).drop(ROW_ID))
        )
        for name in ("raw_members", "raw_activity")
    }
    return union_with_label(profiles, "table_name")


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with at least 0.5% of all activity rows, such as pooled company accounts."""
    keys = parse_activity(read_table(spark, data_dir, "raw_activity").select(MEMBER))
    return profiling.frequent_values(keys, MEMBER, _HEAVY_HITTER_SHARE)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles for each imputation group without sorting."""
    groups = [*[f"'{tier}', {tier}" for tier in SALARY_TIERS], "'overall', 'all'"]
    salaries = (
        known_salaries(read_table(spark, data_dir, "raw_members"), ROW_ID)
        .selectExpr(
            ROW_ID,
            "salary",
            f"stack({len(groups)}, {', '.join(groups)}) AS (type, label)",
        )
        .dropna()
        .select(ROW_ID, struct("type", "label").alias("segment"), "salary")
    )
    return profiling.estimate_quantiles(
        salaries, "segment", "salary", (25, 50, 75)
    ).selectExpr(
        "segment.type AS group_type",
        "segment.label AS group_label",
        "quantile_pct",
        "n AS salary_count",
        "salary",
    )


def collated_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants that reports group as one label to their canonical spelling."""
    spelling_lookup = build_spelling_lookup(
        read_table(spark, data_dir, "loaded_members"), _LABELS
    )
    column_renames = {
        "spelling_rows": "spelling_members",
        "label_rows": "label_members",
    }
    return spelling_lookup.withColumnsRenamed(column_renames)


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the loaded tables and the cleaned extract."""
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    members, activity = read_loaded(spark, data_dir)
    keys = clean_member_keys(raw_members)
    drift_dfs = run_concurrently(
        spark,
        lambda: column_drift(members, clean_members(raw_members), LOYALTY),
        lambda: column_drift(activity, clean_activity(raw_activity, keys), ACTIVITY),
    )
    return union_with_label(
        dict(zip((LOYALTY.name, ACTIVITY.name), drift_dfs)), "table_name"
    )


def member_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a log of attribute changes between the loaded members and the cleaned extract."""
    raw_members, loaded_members = read_tables(
        spark, data_dir, "raw_members", "loaded_members"
    )
    changes = changed_cells(loaded_members, clean_members(raw_members), [MEMBER])
    return publish_table("member_changes", changes, output)


def activity_outside_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded activity dated before the member enrolled or after they cancelled."""
    return anomalies.activity_outside_membership(*read_loaded(spark, data_dir))


def activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member-months whose distance is a high outlier for that month."""
    return anomalies.activity_outliers(read_table(spark, data_dir, "loaded_activity"))


def _read_typed_records(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read and parse each table's raw rows without cleaning them."""
    return {
        table: parse(read_table(spark, data_dir, source))
        for table, (source, parse) in _RECORD_SOURCES.items()
        if table in tables
    }


def _run_check(
    count: Callable[[DataFrame, Table], DataFrame], records: dict[Table, DataFrame]
) -> DataFrame:
    """Run a constraint check on each table and union the results."""
    return union_with_label(
        {table.name: count(df, table) for table, df in records.items()}, "table_name"
    )
