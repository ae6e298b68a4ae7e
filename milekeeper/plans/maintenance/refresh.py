"""Run the full maintenance cycle and publish the tables and reports atomically."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from milekeeper.operators.changes import IS_CHANGE, MERGE_ACTION, checksum
from milekeeper.operators.constraints import require_unique_keys
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.loading.warehouse import (
    publish_tables,
    read_stored,
    refresh_catalog,
)
from milekeeper.plans.maintenance.deletion import restrict_delete
from milekeeper.plans.maintenance.merge import merge_extract, merged_activity
from milekeeper.plans.maintenance.renumbering import applied_changes, cascade_rekey
from milekeeper.plans.reports.suite import write_reports
from milekeeper.schema import ACTIVITY, LOYALTY, MEMBER
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import temporary_staging
from milekeeper.sources.store import Store

SUMMARY = "refresh_summary"

_ACTIVITY_AGGREGATES = {
    "activity_rows": "count(*)",
    "changed_rows": f"count_if({IS_CHANGE})",
    "total_flights": "sum(total_flights)",
    "total_distance": "sum(distance)",
}


def refresh_store(
    store: Store,
    raw_members: DataFrame,
    raw_activity: DataFrame,
    key_changes: DataFrame,
    delete_requests: DataFrame,
) -> DataFrame:
    """Merge an extract, renumber, delete and report; return a change summary per remaining member.

    Each step reads the previous step's output and stores its rejected rows with the reasons.
    Everything is published in one release, so an interrupted run changes nothing. The release
    records its input checksums, and a rerun with the same inputs returns the stored summary.
    """
    inputs = (raw_members, raw_activity, key_changes, delete_requests)
    fingerprint = " ".join(
        run_concurrently(store.spark, *[partial(checksum, df) for df in inputs])
    )
    if SUMMARY in store and store.notes.get("refreshed_from") == fingerprint:
        refresh_catalog(store)
        return store.read(SUMMARY)

    batch = f"refresh {store.release + 1}"
    with temporary_staging(store.spark):
        months = merge_extract(store, raw_members, raw_activity)
        merged_tables = store.read(LOYALTY.name), merged_activity(store, months)
        cascade_rekey(store, key_changes, batch)
        delete_decisions = restrict_delete(store, delete_requests, batch)

        members = read_stored(store, LOYALTY)
        activity = read_stored(store, ACTIVITY)
        run_concurrently(
            store.spark,
            lambda: require_unique_keys(members, LOYALTY),
            lambda: require_unique_keys(activity, ACTIVITY),
            lambda: write_reports(members, activity, store),
            lambda: store.write(
                SUMMARY,
                _build_summary(
                    *merged_tables, applied_changes(store, batch), delete_decisions
                ),
            ),
        )
    publish_tables(store, refreshed_from=fingerprint)
    return store.read(SUMMARY)


def _build_summary(
    members: DataFrame,
    activity: DataFrame,
    key_mapping: DataFrame,
    delete_decisions: DataFrame,
) -> DataFrame:
    """Join merged members to their activity totals, apply key changes and drop deleted members."""
    return (
        members.join(
            aggregate(activity, [MEMBER], **_ACTIVITY_AGGREGATES), MEMBER, "left"
        )
        .withColumnRenamed(MEMBER, "previous_number")
        .join(
            key_mapping.toDF("previous_number", "new_number"), "previous_number", "left"
        )
        .withColumn(MEMBER, coalesce("new_number", "previous_number"))
        .join(delete_decisions.filter("outcome = 'deleted'"), MEMBER, "left_anti")
        .select(
            MEMBER,
            "previous_number",
            MERGE_ACTION,
            "loyalty_card",
            "clv",
            "cancellation_date",
            *_ACTIVITY_AGGREGATES,
        )
        .fillna(0, list(_ACTIVITY_AGGREGATES))
    )
