"""Apply member key change requests and resolve chains of key changes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from milekeeper.operators.constraints import require_unique_keys
from milekeeper.operators.graph import connected_components, resolve_chains
from milekeeper.operators.joins import lookup_join, anti_join_aggregated
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.loading.warehouse import read_stored, overwrite_table
from milekeeper.schema import ACTIVITY, LOYALTY, MEASURES, MEMBER, Table
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage
from milekeeper.sources.store import Store

DECISIONS = "key_change_decisions"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest request per old number by `change_id`, ignoring null and no-op changes."""
    return aggregate(
        changes.filter("old_number <> new_number"),
        ["old_number"],
        new_number="max_by(new_number, change_id)",
        change_id="max(change_id)",
    )


def decide_changes(
    changes: DataFrame, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each distinct request with its `outcome`: `applied` or a rejection reason.

    The reasons are `missing_number`, `same_number`, `superseded` (by a later request for the same
    member), `unknown_member`, `number_taken` (in either table before the batch) and
    `number_contested` (also requested for another member). As a result, chains are not followed
    and swaps are rejected.
    """
    latest_requests = stage(
        latest_changes(changes).join(
            members.selectExpr(f"{MEMBER} AS old_number", "true AS is_member"),
            "old_number",
            "left",
        )
    )
    existing_keys = (
        members.select(MEMBER).unionByName(activity.select(MEMBER)).distinct()
    )
    taken_keys = existing_keys.selectExpr(f"{MEMBER} AS new_number", "true AS is_taken")
    conflicting_keys = (
        aggregate(
            latest_requests.filter("is_member"), ["new_number"], claims="count(*)"
        )
        .join(taken_keys, "new_number", "left")
        .filter("is_taken OR claims > 1")
    )
    decisions = lookup_join(latest_requests, conflicting_keys, "new_number").selectExpr(
        "change_id",
        """CASE WHEN is_member IS NULL THEN 'unknown_member'
                WHEN is_taken THEN 'number_taken'
                WHEN claims > 1 THEN 'number_contested'
                ELSE 'applied' END AS decision""",
    )
    requests = changes.select("change_id", "old_number", "new_number").distinct()
    return requests.join(decisions, "change_id", "left").selectExpr(
        *requests.columns,
        """CASE WHEN old_number IS NULL OR new_number IS NULL THEN 'missing_number'
                WHEN old_number = new_number THEN 'same_number'
                ELSE coalesce(decision, 'superseded') END AS outcome""",
    )


def cascade_rekey(store: Store, changes: DataFrame, batch: str) -> None:
    """Update member keys and cascade them to activity, applying all changes simultaneously.

    Decisions are partitioned by `batch` and published with the tables, so rerunning a batch or
    repeating a request in a later batch is a no-op.
    """
    if batch in store.parts(DECISIONS):
        return
    if DECISIONS in store:
        changes = anti_join_aggregated(
            changes.distinct(), store.read(DECISIONS), "change_id"
        )
    members = read_stored(store, LOYALTY)
    activity = read_stored(store, ACTIVITY)
    store.write_part(DECISIONS, decide_changes(changes, members, activity), batch)
    applied = applied_changes(store, batch)
    run_concurrently(
        store.spark,
        *[partial(_renumber, store, t, applied) for t in (LOYALTY, ACTIVITY)],
    )


def renumbered_activity(store: Store, batch: str) -> DataFrame:
    """Return the stored activity with each row's member number from before the batch."""
    key_mapping = applied_changes(store, batch).withColumnRenamed("new_number", MEMBER)
    return (
        read_stored(store, ACTIVITY)
        .join(key_mapping, MEMBER, "left")
        .selectExpr(
            *ACTIVITY.key,
            f"coalesce(old_number, {MEMBER}) AS previous_number",
            *MEASURES,
        )
    )


def resolve_key_chains(changes: DataFrame) -> DataFrame:
    """Transitively resolve each old number to its final number, which is null for cycles."""
    edges = latest_changes(changes).selectExpr(
        "old_number AS source", "new_number AS target"
    )
    return resolve_chains(edges).toDF("old_number", "final_number", "hops", "cyclic")


def linked_accounts(
    changes: DataFrame, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each linked member number with its connected component's size and flight distance."""
    edges = changes.selectExpr("old_number AS source", "new_number AS target")
    distances = aggregate(activity, [MEMBER], distance="sum(distance)")
    accounts = stage(
        connected_components(edges)
        .withColumnRenamed("node", MEMBER)
        .join(members.selectExpr(MEMBER, "true AS is_member"), MEMBER, "left")
        .join(distances, MEMBER, "left")
    )
    group_stats = aggregate(
        accounts,
        ["component"],
        group_number=f"min({MEMBER})",
        group_size="count(*)",
        group_members="count(is_member)",
        group_distance="coalesce(sum(distance), 0)",
    )
    return lookup_join(
        accounts.select(MEMBER, "component"), group_stats, "component"
    ).drop("component")


def applied_changes(store: Store, batch: str) -> DataFrame:
    """Return the `old_number` and `new_number` of each key change applied in a batch."""
    decisions = store.read(DECISIONS, [batch])
    return decisions.filter("outcome = 'applied'").select("old_number", "new_number")


def _renumber(store: Store, table: Table, applied: DataFrame) -> None:
    """Rewrite a table with the new member numbers and check the affected keys for uniqueness."""
    rekeyed = (
        read_stored(store, table)
        .join(applied.withColumnRenamed("old_number", MEMBER), MEMBER, "left")
        .withColumn(MEMBER, coalesce("new_number", MEMBER))
        .drop("new_number")
    )
    if store.is_whole(table.name):
        store.write(table.name, rekeyed)
    else:
        overwrite_table(store, table, rekeyed)
    new_keys = applied.selectExpr(f"new_number AS {MEMBER}")
    require_unique_keys(
        read_stored(store, table).join(new_keys, MEMBER, "left_semi"), table
    )
