"""Exactly-once micro-batch writes to a store, at a cost that scales with the batch size."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from milekeeper.errors import IntegrityError
from milekeeper.sources.files import Location
from milekeeper.sources.scratch import stage, temporary_staging
from milekeeper.sources.store import Store

Combine = Callable[[DataFrame], DataFrame]

# Below this many parts, merging on read is cheaper than compacting.
_MIN_PARTS_TO_COMPACT = 4


def build_store_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that publishes everything `process_batch` writes for a batch as one release.

    The release records the query ID and batch ID. When Spark replays the last batch after a restart,
    it is either already published and skipped, or has left no visible changes and is reprocessed.
    Raises `IntegrityError` during the query if the store and checkpoint do not match.
    """
    checkpoint_dir = f"{folder}/_checkpoint"
    cached_store: Store | None = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal cached_store
        # Reuse the open store for the next batch only if this one succeeds.
        store, cached_store = cached_store or Store(batch_df.sparkSession, folder), None
        query_id = json.loads(
            Location(store.spark, f"{checkpoint_dir}/metadata").read_text()
        )["id"]
        last_batch_id = store.notes.get("batch", -1)
        if store.notes.get("query", query_id) != query_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise IntegrityError(
                f"{folder} was not written with the checkpoint that it has now"
            )
        if batch_id > last_batch_id:
            with temporary_staging(store.spark):
                process_batch(store, batch_df)
            store.publish(query=query_id, batch=batch_id)
        elif output_mode != "append":
            # An aggregation only commits its state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        cached_store = store

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    return writer.option("checkpointLocation", checkpoint_dir)


def build_stateful_store_writer(
    stream_df: DataFrame,
    totals_df: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame, DataFrame], object],
) -> DataStreamWriter:
    """Like `build_store_writer`, but also pass `process_batch` running totals for the batch's keys.

    `totals_df` is an aggregation of the same stream. Its keyed state summarizes earlier batches, so
    a batch never has to scan historical data.
    """
    combined_df = stream_df.selectExpr("struct(*) AS arrival").unionByName(
        totals_df.selectExpr("struct(*) AS total"), allowMissingColumns=True
    )

    def process_combined_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        process_batch(
            store,
            *[
                batch_df.filter(f"{c} IS NOT NULL").select(f"{c}.*")
                for c in batch_df.columns
            ],
        )

    return build_store_writer(combined_df, folder, process_combined_batch, "update")


def process_available_data(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def upsert_rows(
    store: Store, table: str, updates_df: DataFrame, combine: Combine
) -> None:
    """Append a batch's updates to a merge-on-read table. Read it with `read_upserted`.

    `combine` must associatively reduce rows to one per key, and `updates_df` must already be reduced.
    A part is only compacted once the later parts together are at least as large, so both the number
    of parts and the number of rewrites per row are logarithmic.
    """
    part_name = str(store.release + 1)
    row_counts = store.notes.setdefault(f"{table}_rows", {})
    row_counts[part_name] = store.write_part(table, updates_df, part_name).count()

    parts = list(row_counts)
    while parts and row_counts[parts[0]] > sum(
        row_counts[later_part] for later_part in parts[1:]
    ):
        del parts[0]
    if len(parts) >= _MIN_PARTS_TO_COMPACT:
        compacted_df = combine(store.read(table, parts))
        for part in parts:
            store.detach(table, part)
            del row_counts[part]
        row_counts[part_name] = store.write_part(table, compacted_df, part_name).count()


def read_upserted(store: Store, table: str, combine: Combine) -> DataFrame:
    df = store.read(table)
    return combine(df) if len(store.parts(table)) > 1 else df
