"""Upsert a newly cleaned extract into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milekeeper.operators.changes import IS_CHANGE, MERGE_ACTION, checksum, upsert
from milekeeper.operators.constraints import (
    OUTCOME,
    is_loaded,
    reject_orphans,
    validation_outcome,
)
from milekeeper.operators.conversion import cast_to
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.cleaning.activity import clean_activity
from milekeeper.plans.cleaning.members import clean_member_keys, clean_members
from milekeeper.plans.loading.warehouse import (
    MONTH_PARTITION_EXPR,
    read_stored,
    overwrite_table,
    write_month_partitions,
)
from milekeeper.plans.reports.standard import monthly_trend
from milekeeper.schema import ACTIVITY, LOYALTY, MEMBER, Table
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage, temporary_staging
from milekeeper.sources.store import Store

TREND = "monthly_trend"

_MONTH = ["activity_year", "activity_month"]


def merge_extract(
    store: Store, raw_members: DataFrame, raw_activity: DataFrame
) -> list[str]:
    """Clean a raw extract and merge its members, then its activity; return the merged months."""
    with temporary_staging(store.spark):
        activity, *_ = run_concurrently(
            store.spark,
            lambda: _validate_rows(
                clean_activity(raw_activity, clean_member_keys(raw_members)), ACTIVITY
            ),
            lambda: merge_members(store, clean_members(raw_members)),
            lambda: _partition_by_month(store),
        )
        return _merge_validated_activity(store, activity)


def merge_members(store: Store, incoming: DataFrame) -> DataFrame:
    """Upsert cleaned members and return the member table with each row's `merge_action`.

    Rows that violate the table's constraints go to `refused_loyalty`. No members are deleted.
    """
    validated = _validate_rows(incoming, LOYALTY)
    valid_rows = cast_to(validated.filter(is_loaded()), LOYALTY.types)
    merged = upsert(read_stored(store, LOYALTY), valid_rows, LOYALTY.key)
    run_concurrently(
        store.spark,
        lambda: store.write(LOYALTY.name, merged),
        lambda: _quarantine(store, LOYALTY, validated, validated),
    )
    return store.read(LOYALTY.name)


def merge_activity(store: Store, incoming: DataFrame) -> list[str]:
    """Upsert cleaned monthly activity and return the merged months. Other months are not read.

    Incoming rows replace stored rows rather than adding to them, so the merge is idempotent.
    Rows that violate constraints or have no matching member go to `refused_activity`. If the
    store has a monthly trend, pass the months to `refresh_monthly_trend` before publishing.
    """
    _partition_by_month(store)
    return _merge_validated_activity(store, _validate_rows(incoming, ACTIVITY))


def merged_activity(store: Store, months: list[str]) -> DataFrame:
    """Return the activity table with each row's `merge_action`, right after merging `months`."""
    other_months = [
        month for month in store.parts(ACTIVITY.name) if month not in months
    ]
    unchanged = read_stored(store, ACTIVITY, other_months).withColumn(
        MERGE_ACTION, lit("kept")
    )
    return store.read(ACTIVITY.name, months).unionByName(unchanged)


def start_monthly_trend(store: Store) -> None:
    """Initialize the monthly trend table from the stored activity if it does not exist."""
    if TREND not in store:
        store.write(TREND, monthly_trend(read_stored(store, ACTIVITY)))


def refresh_monthly_trend(store: Store, months: list[str]) -> DataFrame:
    """Incrementally refresh the trend after merging `months`; return it with per-month deltas.

    Only merged months are read, and only those with changed rows are replaced. Their totals are
    recomputed rather than adjusted, so repeating a refresh cannot double-count a change.
    """
    updates = aggregate(
        store.read(ACTIVITY.name, months),
        [
            "year(activity_date) AS activity_year",
            "month(activity_date) AS activity_month",
        ],
        total_flights_booked="sum(total_flights)",
        total_flight_distance="sum(distance)",
        changed_rows=f"count_if({IS_CHANGE})",
    )
    updates = stage(updates.filter("changed_rows > 0"))
    old_trend = store.read(TREND)
    merged = upsert(old_trend, updates.drop("changed_rows"), _MONTH)
    new_trend = store.write(TREND, merged.drop(MERGE_ACTION))
    return (
        new_trend.join(
            old_trend.toDF(*_MONTH, "flights_before", "distance_before"), _MONTH, "left"
        )
        .join(updates.select(*_MONTH, "changed_rows"), _MONTH, "left")
        .selectExpr(
            *new_trend.columns,
            "total_flights_booked - coalesce(flights_before, 0) AS flights_change",
            "total_flight_distance - coalesce(distance_before, 0) AS distance_change",
            "coalesce(changed_rows, 0) AS changed_rows",
        )
    )


def _validate_rows(incoming: DataFrame, table: Table) -> DataFrame:
    return stage(incoming.withColumn(OUTCOME, validation_outcome(table)))


def _merge_validated_activity(store: Store, extract: DataFrame) -> list[str]:
    validated = reject_orphans(extract, read_stored(store, LOYALTY), MEMBER)
    valid_rows = cast_to(validated.filter(is_loaded()), ACTIVITY.types)

    def merge_months() -> list[str]:
        months = [
            str(month)
            for (month,) in valid_rows.selectExpr(MONTH_PARTITION_EXPR)
            .distinct()
            .collect()
        ]
        existing_rows = read_stored(store, ACTIVITY, months)
        merged = upsert(existing_rows, valid_rows, ACTIVITY.key)
        return write_month_partitions(
            store, merged, like=existing_rows.unionByName(valid_rows)
        )

    months, _ = run_concurrently(
        store.spark,
        merge_months,
        lambda: _quarantine(store, ACTIVITY, extract, validated),
    )
    return months


def _quarantine(
    store: Store, table: Table, extract: DataFrame, validated: DataFrame
) -> None:
    """Write rejected rows to a partition keyed by extract checksum; only a rerun overwrites it."""
    rejected_rows = cast_to(
        validated.filter(~is_loaded()), table.clean_types | {OUTCOME: "string"}
    )
    store.write_part(f"refused_{table.name}", rejected_rows, checksum(extract))


def _partition_by_month(store: Store) -> None:
    """Rewrite unpartitioned activity as monthly partitions that a merge can overwrite."""
    if store.is_whole(ACTIVITY.name):
        overwrite_table(store, ACTIVITY, read_stored(store, ACTIVITY))
