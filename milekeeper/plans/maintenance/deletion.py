"""Delete members on request, unless activity rows reference them (ON DELETE RESTRICT)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from milekeeper.operators.reshape import aggregate
from milekeeper.plans.loading.warehouse import read_stored
from milekeeper.schema import ACTIVITY, LOYALTY, MEMBER
from milekeeper.sources.scratch import stage, temporary_staging
from milekeeper.sources.store import Store

DECISIONS = "delete_decisions"


def decide_deletions(
    requests: DataFrame, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each requested key's `outcome`: `unknown`, `blocked` (has activity) or `deleted`."""
    request_counts = aggregate(
        requests.filter(f"{MEMBER} IS NOT NULL"),
        [MEMBER],
        request_count="count(DISTINCT request_id)",
    )
    return (
        request_counts.join(
            members.selectExpr(MEMBER, "true AS is_member"), MEMBER, "left"
        )
        .join(aggregate(activity, [MEMBER], activity_rows="count(*)"), MEMBER, "left")
        .selectExpr(
            MEMBER,
            """CASE WHEN is_member IS NULL THEN 'unknown'
                    WHEN activity_rows > 0 THEN 'blocked'
                    ELSE 'deleted' END AS outcome""",
            "request_count",
            "coalesce(activity_rows, 0) AS activity_rows",
        )
    )


def restrict_delete(store: Store, requests: DataFrame, batch: str) -> DataFrame:
    """Delete the requested members that have no activity, and return all decisions.

    Decisions are partitioned by `batch` and the resulting table version. While the tables are
    unchanged, rerunning the batch returns the original decisions instead of reporting deleted
    members as unknown. After any change to the tables, the requests are re-evaluated.
    """

    def get_partition_name() -> str:
        return f"{batch} {store.version(LOYALTY.name, ACTIVITY.name)}"

    if get_partition_name() not in store.parts(DECISIONS):
        with temporary_staging(store.spark):
            members = read_stored(store, LOYALTY)
            decisions = stage(
                decide_deletions(requests, members, read_stored(store, ACTIVITY))
            )
            to_delete = decisions.filter("outcome = 'deleted'")
            store.write(LOYALTY.name, members.join(to_delete, MEMBER, "left_anti"))
            store.write_part(DECISIONS, decisions, get_partition_name())
    return store.read(DECISIONS, [get_partition_name()])
