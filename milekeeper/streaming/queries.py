"""Streaming jobs over the tables in a data directory.

Each job processes the currently available files and returns the table it maintains. When rerun
with the same `output`, it resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from milekeeper.plans.cleaning.members import clean_member_keys
from milekeeper.sources.scratch import scratch_folder
from milekeeper.sources.store import Store
from milekeeper.sources.tables import read_table_stream, read_table
from milekeeper.streaming import activity, members, monitors
from milekeeper.streaming.sink import process_available_data


def stream_clean_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the clean member-month table, handling late and duplicate rows."""
    raw_df = read_table_stream(spark, data_dir, "raw_activity")
    member_keys_df = clean_member_keys(read_table(spark, data_dir, "raw_members"))
    return activity.read_member_months(
        _run_stream_job(activity.clean_activity_writer, output, raw_df, member_keys_df)
    )


def stream_activity_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute member-month totals from branch activity files, deduplicating redelivered files."""
    files_df = read_table_stream(spark, data_dir, "csv_files")
    return activity.read_member_months(
        _run_stream_job(activity.activity_files_writer, output, files_df)
    )


def stream_member_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert out-of-order records into a table with one validated row per member."""
    raw_df = read_table_stream(spark, data_dir, "raw_members")
    return members.read_members(
        _run_stream_job(members.member_upserts_writer, output, raw_df)
    )


def stream_orphan_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each activity row as released, or as pending until a valid member record arrives."""
    streams = [
        read_table_stream(spark, data_dir, name)
        for name in ("raw_members", "raw_activity")
    ]
    return members.read_release_status(
        _run_stream_job(members.orphan_release_writer, output, *streams)
    )


def stream_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows, missing keys, invalid dates and rows with negative measures per delivery day."""
    raw_df = read_table_stream(spark, data_dir, "raw_activity")
    return _run_stream_job(monitors.delivery_audit_writer, output, raw_df).read(
        monitors.DELIVERY_AUDIT
    )


def stream_late_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly totals, reporting rows delivered after the monthly cutoff separately."""
    raw_df = read_table_stream(spark, data_dir, "raw_activity")
    return _run_stream_job(monitors.late_activity_writer, output, raw_df).read(
        monitors.MONTHLY_ARRIVALS
    )


def stream_tier_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate monthly flights, distance and flying members per card tier."""
    raw_df = read_table_stream(spark, data_dir, "raw_activity")
    members_df = read_table(spark, data_dir, "loaded_members")
    return _run_stream_job(monitors.tier_trend_writer, output, raw_df, members_df).read(
        monitors.TIER_TREND
    )


def stream_top_members(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of each year's top ten members by total distance."""
    raw_df = read_table_stream(spark, data_dir, "raw_activity")
    members_df = read_table(spark, data_dir, "loaded_members")
    return _run_stream_job(
        monitors.leaderboard_writer, output, raw_df, members_df
    ).read(monitors.LEADERBOARD)


def _run_stream_job(
    job: Callable[..., DataStreamWriter], output: str | None, *inputs: DataFrame
) -> Store:
    spark = inputs[0].sparkSession
    folder = output or scratch_folder(spark, "stream")
    process_available_data(job(*inputs, folder))
    return Store(spark, folder)
