"""Streaming writers for member upserts and for activity that arrives before its member record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamWriter

from milekeeper.functions import cells
from milekeeper.operators.conversion import add_pushdown_barrier, round_amounts
from milekeeper.operators.duplicates import keep_first
from milekeeper.operators.joins import skew_join, lookup_join
from milekeeper.operators.reshape import aggregate, union_with_label
from milekeeper.operators.sizes import repartition_small_scan
from milekeeper.plans.cleaning.activity import keyed_activity
from milekeeper.plans.cleaning.members import (
    is_complete,
    member_records,
    repair_members,
)
from milekeeper.plans.quality.rejections import incomplete_members
from milekeeper.schema import ACTIVITY, ACTIVITY_FEED, LOYALTY, MEASURES, MEMBER, ROW_ID
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage_with_metrics
from milekeeper.sources.store import Store
from milekeeper.streaming.sink import (
    build_store_writer,
    build_stateful_store_writer,
    read_upserted,
    upsert_rows,
)

RELEASED = "released"
HELD = "held"
CLEARED = "cleared_members"


def member_upserts_writer(raw: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each member's complete record with the lowest `row_id`, regardless of arrival order.

    Records are repaired and rounded, but salaries are not imputed: the medians require a full
    extract. Incomplete records go to `rejected_loyalty`. Read the table with `read_members`.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = repartition_small_scan(batch_df, ROW_ID)
        deduplicated_df = repair_members(
            _first_records(member_records(batch_df).filter(is_complete()))
        )
        updates_df = round_amounts(deduplicated_df, LOYALTY.amounts).selectExpr(
            *LOYALTY.columns, ROW_ID
        )
        run_concurrently(
            store.spark,
            lambda: upsert_rows(store, LOYALTY.name, updates_df, _first_records),
            lambda: store.append("rejected_loyalty", incomplete_members(batch_df)),
        )

    return build_store_writer(raw, folder, process_batch)


def read_members(store: Store) -> DataFrame:
    """Read the current member table written by `member_upserts_writer`."""
    return read_upserted(store, LOYALTY.name, _first_records)


def orphan_release_writer(
    raw_members: DataFrame, raw_activity: DataFrame, folder: str
) -> DataStreamWriter:
    """Append each activity row to `released` once its member has a complete record, however late.

    Until then the row is buffered in `held`, which is only scanned when a member with buffered rows
    arrives. A stream-stream join would hide the pending rows in its state store and send all rows
    of a pooled account to one task. The state here is two counters per loyalty number.
    """
    enrollments_df = member_records(raw_members).filter(is_complete()).select(MEMBER)
    events_df = raw_activity.selectExpr(*ACTIVITY_FEED.types).unionByName(
        enrollments_df.toDF("enrolled"), allowMissingColumns=True
    )

    def process_batch(
        store: Store, batch_df: DataFrame, running_counts_df: DataFrame
    ) -> None:
        batch_df = repartition_small_scan(batch_df, ROW_ID)
        activity_df = keyed_activity(
            batch_df.filter("enrolled IS NULL"), ROW_ID, *MEASURES
        )
        unmatched_keys_df = running_counts_df.filter("records = 0").selectExpr(
            MEMBER, f"'{HELD}' AS status"
        )
        activity_df = lookup_join(activity_df, unmatched_keys_df, MEMBER).select(
            *activity_df.columns, "status"
        )
        if HELD in store:
            released_df = _release_held_rows(
                store, _aggregate_member_arrivals(batch_df), running_counts_df
            )
            activity_df = activity_df.unionByName(released_df, allowMissingColumns=True)
        store.append_split(
            [RELEASED, HELD], activity_df.fillna({"status": RELEASED}), "status"
        )

    return build_stateful_store_writer(
        events_df, _aggregate_member_arrivals(events_df), folder, process_batch
    )


def read_pending(store: Store) -> DataFrame:
    """Read the activity rows that have no complete member record yet."""
    held_df = store.read(HELD)
    if CLEARED not in store:
        return held_df
    return skew_join(held_df, store.read(CLEARED), MEMBER, "left_anti").select(
        *held_df.columns
    )


def read_release_status(store: Store) -> DataFrame:
    """Read every keyed activity row received so far, with its `status`: released or pending."""
    status_df = union_with_label(
        {RELEASED: store.read(RELEASED), "pending": read_pending(store)}, "status"
    )
    return status_df.select(ROW_ID, *ACTIVITY.key, "status")


def _first_records(records: DataFrame) -> DataFrame:
    return keep_first(records, [MEMBER], ROW_ID)


def _aggregate_member_arrivals(events_df: DataFrame) -> DataFrame:
    """Count complete member `records` and `activity_rows` per loyalty number."""
    loyalty_number = coalesce("enrolled", cells.whole_number(MEMBER)).alias(MEMBER)
    return aggregate(
        add_pushdown_barrier(events_df.select(loyalty_number, "enrolled")).dropna(
            subset=MEMBER
        ),
        [MEMBER],
        records="count(enrolled)",
        activity_rows="count_if(enrolled IS NULL)",
    )


def _release_held_rows(
    store: Store, batch_counts_df: DataFrame, running_counts_df: DataFrame
) -> DataFrame:
    """Return the held rows of members whose first record is in this batch.

    Those members are marked as cleared. Released rows stay in `held` until they make up half of it.
    """
    cleared_df, (cleared_count,) = stage_with_metrics(
        running_counts_df.join(
            batch_counts_df.toDF(MEMBER, "new_records", "new_rows"), MEMBER
        )
        .filter("records > 0 AND records = new_records AND activity_rows > new_rows")
        .select(MEMBER),
        "count(*)",
    )
    held_df = store.read(HELD)
    if not cleared_count:
        return held_df.limit(0)

    released_df, (released_count,) = stage_with_metrics(
        skew_join(held_df, cleared_df, MEMBER, "left_semi"), "count(*)"
    )
    store.append(CLEARED, cleared_df)
    store.notes["freed_rows"] = store.notes.get("freed_rows", 0) + released_count
    if 2 * store.notes["freed_rows"] >= held_df.count():
        pending_df = read_pending(store)
        store.detach(HELD)
        store.detach(CLEARED)
        store.write_part(HELD, pending_df, "0")
        store.notes["freed_rows"] = 0
    return released_df
