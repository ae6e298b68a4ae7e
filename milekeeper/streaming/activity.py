"""Incrementally update cleaned member-month totals from a stream of raw rows or branch files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.streaming import DataStreamWriter

from milekeeper.operators.duplicates import collapse_to_grain
from milekeeper.operators.joins import skew_join, anti_join_aggregated
from milekeeper.operators.reshape import aggregate
from milekeeper.operators.sizes import shuffle_hash_if_large, repartition_small_scan
from milekeeper.plans.cleaning.activity import (
    activity_records,
    keyed_activity,
    aggregate_member_months,
    round_measures,
    missing_key_reason,
)
from milekeeper.plans.intake.files import (
    IS_OK,
    file_records,
    inspect_files,
    refused_files,
)
from milekeeper.plans.quality.rejections import rejected_activity
from milekeeper.schema import ACTIVITY, ACTIVITY_FEED, MEASURES, MEMBER, ROW_ID
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage
from milekeeper.sources.store import Store
from milekeeper.streaming.sink import build_store_writer, read_upserted, upsert_rows

MEMBER_MONTHS = "member_months"
RECEIVED_FILES = "received_files"


def clean_activity_writer(
    raw: DataFrame, members: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a writer that adds incoming rows to the monthly totals of a static set of members.

    Rows with no key, no date or no matching member are written to `rejected_activity`.
    """
    member_keys = stage(members.select(MEMBER))
    member_lookup = shuffle_hash_if_large(member_keys)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = repartition_small_scan(batch_df, ROW_ID)
        run_concurrently(
            store.spark,
            lambda: _add_to_months(
                store, aggregate_member_months(batch_df).join(member_lookup, MEMBER)
            ),
            lambda: store.append(
                "rejected_activity", rejected_activity(batch_df, member_keys)
            ),
        )

    return build_store_writer(raw, folder, process_batch)


def activity_files_writer(files: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that adds activity files to the monthly totals, deduplicated by content.

    `received_files` logs every file with its digest, status and `is_ingested` flag.
    Invalid files are written to `refused_files`, and invalid records to `skipped_records`.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        hashed_files = repartition_small_scan(batch_df, "file_id").withColumn(
            "digest", sha2("csv_text", 256)
        )
        inspected_files = stage(inspect_files(hashed_files))
        ingestion_log = store.append(
            RECEIVED_FILES, _build_ingestion_log(store, inspected_files)
        )
        new_files = inspected_files.join(
            ingestion_log.filter("is_ingested"), "file_id", "left_semi"
        )
        records = file_records(new_files, ACTIVITY_FEED)

        valid_records = keyed_activity(records.filter("NOT is_long"), *MEASURES)
        reason = when(col("is_long"), "long_record").otherwise(missing_key_reason())
        skipped_records = (
            activity_records(records, "file_id", "record_no", "record", "is_long")
            .select("file_id", "record_no", "record", reason.alias("reason"))
            .filter("reason IS NOT NULL")
        )
        run_concurrently(
            store.spark,
            lambda: _add_to_months(
                store,
                _sum_by_member_month(
                    valid_records.selectExpr("1L AS record_count", "*")
                ),
            ),
            lambda: store.append("skipped_records", skipped_records),
            lambda: store.append("refused_files", refused_files(inspected_files)),
        )

    return build_store_writer(
        files.filter(col("feed") == ACTIVITY_FEED.name), folder, process_batch
    )


def read_member_months(store: Store) -> DataFrame:
    """Read the current totals, rounding only on read to avoid per-batch rounding error."""
    return round_measures(read_upserted(store, MEMBER_MONTHS, _sum_by_member_month))


def _add_to_months(store: Store, totals: DataFrame) -> None:
    upsert_rows(store, MEMBER_MONTHS, totals, _sum_by_member_month)


def _sum_by_member_month(rows: DataFrame) -> DataFrame:
    measure_columns = [name for name in rows.columns if name not in ACTIVITY.key]
    return collapse_to_grain(rows, ACTIVITY.key, measure_columns)


def _build_ingestion_log(store: Store, inspected_files: DataFrame) -> DataFrame:
    """List a batch's files, setting `is_ingested` on the first valid file for each new digest."""
    files_to_ingest = aggregate(
        inspected_files.filter(IS_OK), ["digest"], file_id="min(file_id)"
    )
    if RECEIVED_FILES in store:
        # Filter the ingestion history by this batch's digests to avoid shuffling the history.
        files_to_ingest = stage(files_to_ingest)
        history = store.read(RECEIVED_FILES).filter("is_ingested")
        duplicate_digests = skew_join(
            history.select("digest"), files_to_ingest, "digest", "left_semi"
        )
        files_to_ingest = anti_join_aggregated(
            files_to_ingest, duplicate_digests, "digest"
        )
    return (
        inspected_files.select("file_id", "file_name", "digest", "status")
        .join(
            files_to_ingest.selectExpr("file_id", "true AS is_ingested"),
            "file_id",
            "left",
        )
        .fillna({"is_ingested": False})
    )
