"""Maintenance jobs for a data directory.

The directory's loaded tables are never modified. They seed the store in `output`, and later runs
with the same `output` continue from its last published state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milekeeper.operators.changes import checksum
from milekeeper.plans.cleaning.members import clean_members
from milekeeper.plans.loading.warehouse import publish_tables
from milekeeper.plans.maintenance import deletion, merge, refresh, renumbering
from milekeeper.schema import ACTIVITY, LOYALTY
from milekeeper.sources.store import Store, output_store
from milekeeper.sources.tables import read_loaded, read_table, read_tables, table_path

_EXTRACT = ("raw_members", "raw_activity")


def merge_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newly cleaned members; return the member table with each row's merge action."""
    store = output_store(spark, output)
    if LOYALTY.name not in store:
        store.write(LOYALTY.name, read_table(spark, data_dir, "loaded_members"))
        store.publish()
    merged = merge.merge_members(
        store, clean_members(read_table(spark, data_dir, "raw_members"))
    )
    publish_tables(store)
    return merged


def merge_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the newly cleaned extract; return the activity table with each row's merge action."""
    store = _open_store(spark, data_dir, output)
    months = merge.merge_extract(store, *read_tables(spark, data_dir, *_EXTRACT))
    if merge.TREND in store:
        merge.refresh_monthly_trend(store, months)
    publish_tables(store)
    return merge.merged_activity(store, months)


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the extract and update the stored monthly trend; return it with per-month deltas."""
    store = _open_store(spark, data_dir, output)
    merge.start_monthly_trend(store)
    months = merge.merge_extract(store, *read_tables(spark, data_dir, *_EXTRACT))
    trend_deltas = merge.refresh_monthly_trend(store, months)
    publish_tables(store)
    return trend_deltas


def cascade_rekey(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply key changes to both tables; return the activity with its previous member numbers."""
    store = _open_store(spark, data_dir, output)
    changes = read_table(spark, data_dir, "key_changes")
    batch = checksum(changes)
    renumbering.cascade_rekey(store, changes, batch)
    publish_tables(store)
    return renumbering.renumbered_activity(store, batch)


def restrict_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete the requested members who have no activity; return the outcome per member number."""
    store = _open_store(spark, data_dir, output)
    requests = read_table(spark, data_dir, "delete_requests")
    decisions = deletion.restrict_delete(store, requests, batch=checksum(requests))
    publish_tables(store)
    return decisions


def store_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge, renumber, delete and report in one release; return a per-member change summary."""
    inputs = read_tables(spark, data_dir, *_EXTRACT, "key_changes", "delete_requests")
    return refresh.refresh_store(_open_store(spark, data_dir, output), *inputs)


def resolve_key_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of key changes to its final member number, and detect cycles."""
    return renumbering.resolve_key_chains(read_table(spark, data_dir, "key_changes"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group member numbers linked by key change requests, with each group's flight distance."""
    changes = read_table(spark, data_dir, "key_changes")
    return renumbering.linked_accounts(changes, *read_loaded(spark, data_dir))


def _open_store(spark: SparkSession, data_dir: str, output: str | None) -> Store:
    """Open the store in `output`, attaching the loaded tables from `data_dir` where missing."""
    store = output_store(spark, output)
    for table, name in ((LOYALTY, "loaded_members"), (ACTIVITY, "loaded_activity")):
        if table.name not in store:
            store.attach(table.name, table_path(data_dir, name))
    return store
