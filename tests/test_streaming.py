"""Test that streaming matches batch results despite batching, ordering, failures and replays."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from milekeeper.jobs import discover_jobs
from milekeeper.sources.store import Store
from milekeeper.sources.tables import read_table_stream
from milekeeper.streaming import activity, monitors, queries
from milekeeper.streaming.sink import process_available_data, read_upserted, upsert_rows
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    get_expected_rows,
    make_member,
    make_raw_member,
    make_raw_activity,
    collect_sorted_rows,
    write_tables,
)
from tests.worked_example import HEADERS

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    """Run all jobs on three batches, failing once just before and once just after publishing."""
    base_dir = tmp_path_factory.mktemp("streams")
    tables = generate_edge_case_tables(seed=1)
    incremental_dir = write_tables(
        base_dir / "growing", loaded_members=tables["loaded_members"]
    )
    # stream_clean_activity reads raw_members as a static table, so write it in full up front.
    static_members_dir = write_tables(
        base_dir / "fixed", raw_members=tables["raw_members"]
    )
    data_dirs = dict.fromkeys(STREAMING_JOBS, incremental_dir) | {
        "stream_clean_activity": static_members_dir
    }
    publish = Store.publish

    def fail_before_publish(store, **metadata):
        raise InterruptedError

    def fail_after_publish(store, **metadata):
        publish(store, **metadata)
        raise InterruptedError

    def run_job(name):
        return STREAMING_JOBS[name](
            spark, data_dirs[name], str(base_dir / name)
        ).collect()

    def run_all_jobs(publish_fn):
        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
            patch.setattr(Store, "publish", publish_fn)
            patch.setattr("milekeeper.sources.store._COMPACT_EVERY", 2)
            return {name: pool.submit(run_job, name) for name in STREAMING_JOBS}

    for batch_index, publish_fns in enumerate(
        [[publish], [fail_before_publish, fail_after_publish], [publish]]
    ):
        for table in ("raw_members", "raw_activity", "csv_files"):
            add_parquet_file(incremental_dir, table, tables[table][batch_index::3])
        add_parquet_file(
            static_members_dir, "raw_activity", tables["raw_activity"][batch_index::3]
        )
        for publish_fn in publish_fns:
            futures = run_all_jobs(publish_fn)
            if publish_fn is not publish:
                assert all(
                    "InterruptedError" in str(f.exception()) for f in futures.values()
                )
    return data_dirs, base_dir, futures


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_exactly_once_across_failures_and_replays(interrupted, name):
    data_dirs, _, futures = interrupted
    assert_same_rows(
        futures[name].result(), get_expected_rows(data_dirs[name], name).fetchall()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_clean_activity", "activity"), ("stream_member_upserts", "loyalty")],
)
def test_each_invalid_row_is_quarantined_once(spark, interrupted, name, table):
    data_dirs, base_dir, _ = interrupted
    quarantine_df = Store(spark, str(base_dir / name)).read(f"rejected_{table}")
    rejected_rows = get_expected_rows(data_dirs[name], "rejected_rows").fetchall()
    expected = [
        row[1:] for row in rejected_rows if row[0] == table and row[2] != "duplicate"
    ]
    assert_same_rows(collect_sorted_rows(quarantine_df, "row_id", "reason"), expected)


def test_orphan_activity_is_pending_until_complete_member_record_arrives(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, raw_activity=[make_raw_activity(1, 5, 2024, 1)])

    def process_batch(*records):
        add_parquet_file(data_dir, "raw_members", records)
        return collect_sorted_rows(
            queries.stream_orphan_release(spark, data_dir, f"{data_dir}/output"),
            "status",
        )

    assert process_batch(make_raw_member(1, 5, city="NA")) == [("pending",)]
    assert process_batch(make_raw_member(2, 5)) == [("released",)]
    assert process_batch(make_raw_member(3, 5)) == [("released",)]


def test_member_can_reenter_leaderboard(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, loaded_members=[make_member(member_id) for member_id in range(11)]
    )

    def process_batch(*distances):
        add_parquet_file(
            data_dir,
            "raw_activity",
            [make_raw_activity(0, n, 2024, 1, distance=d) for n, d in distances],
        )
        leaderboard_df = queries.stream_top_members(
            spark, data_dir, f"{data_dir}/output"
        )
        return collect_sorted_rows(
            leaderboard_df.filter("loyalty_number = 0"), "place", "total_distance"
        )

    assert process_batch((0, 50)) == [(1, 50)]
    assert process_batch(*[(member_id, 60) for member_id in range(1, 11)]) == []
    assert process_batch((0, 20)) == [(1, 70)]


def test_late_rows_are_stored_as_adjustments(spark, tmp_path):
    arrival_times = [datetime(2024, 2, 10, 23, 59, 59), datetime(2024, 2, 11), None]
    rows = [
        make_raw_activity(i, 1, 2024, 1, delivered_at=ts)
        for i, ts in enumerate(arrival_times)
    ]
    stream_df = read_table_stream(
        spark, write_tables(tmp_path, raw_activity=rows), "raw_activity", 1
    )
    process_available_data(
        monitors.late_activity_writer(stream_df, f"{tmp_path}/output")
    )

    store = Store(spark, f"{tmp_path}/output")
    arrivals = collect_sorted_rows(
        store.read(monitors.MONTHLY_ARRIVALS), "arrival", "row_count"
    )
    assert arrivals == [("late", 1), ("on_time", 1), ("untimed", 1)]
    assert (
        store.release,
        collect_sorted_rows(store.read(monitors.ADJUSTMENTS), "row_id"),
    ) == (3, [(1,)])


def test_duplicate_file_is_recorded_but_not_ingested(spark, tmp_path):
    text = (
        f"{HEADERS['activity']}\n1,2024,1,0.5,0,0,0,0\n1,2024,13\n1,2,3,4,5,6,7,8,9\n"
    )
    data_dir = write_tables(tmp_path)
    for batch in ({1: text, 2: text}, {3: text, 4: f"{text}\n", 5: '"'}):
        rows = [
            {"file_id": i, "feed": "activity", "csv_text": content}
            for i, content in batch.items()
        ]
        add_parquet_file(data_dir, "csv_files", rows)
        totals_df = queries.stream_activity_files(spark, data_dir, f"{data_dir}/output")

    store = Store(spark, f"{data_dir}/output")
    assert collect_sorted_rows(totals_df, "record_count", "total_flights") == [(2, 1)]
    received_files = collect_sorted_rows(
        store.read(activity.RECEIVED_FILES), "file_id", "is_ingested"
    )
    assert received_files == [(1, True), (2, False), (3, False), (4, True), (5, False)]
    assert collect_sorted_rows(store.read("refused_files"), "file_id", "status") == [
        (5, "malformed")
    ]
    skipped_df = store.read("skipped_records").filter("file_id = 1")
    assert collect_sorted_rows(skipped_df, "record_no", "reason") == [
        (2, "invalid_date"),
        (3, "long_record"),
    ]


def test_store_restored_without_checkpoint_is_rejected(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_activity=[make_raw_activity(1, 1, 2024, 1)]
    )
    queries.stream_late_activity(spark, data_dir, f"{tmp_path}/output")
    restored_dir = copytree(
        tmp_path / "output",
        tmp_path / "restored",
        ignore=ignore_patterns("_checkpoint"),
    )
    with pytest.raises(StreamingQueryException, match="IntegrityError"):
        queries.stream_late_activity(spark, data_dir, str(restored_dir))


@pytest.mark.parametrize(
    "name",
    [
        "stream_member_upserts",
        "stream_clean_activity",
        "stream_activity_files",
        "stream_orphan_release",
        "stream_tier_trend",
    ],
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, name):
    data_dir = write_tables(tmp_path / "data")
    output_dir = tmp_path / "output"

    def ingest_and_count_stored_rows(member_ids, active_ids):
        lines = "".join(f"{n},2024,{n % 12 + 1},1,1,1,0,0\n" for n in active_ids)
        file_record = {
            "file_id": len(active_ids),
            "feed": "activity",
            "csv_text": f"{HEADERS['activity']}\n{lines}",
        }
        add_parquet_file(data_dir, "csv_files", [file_record])
        add_parquet_file(
            data_dir, "raw_members", [make_raw_member(n, n) for n in member_ids]
        )
        add_parquet_file(
            data_dir,
            "raw_activity",
            [
                make_raw_activity(len(active_ids) + n, n, 2024, n % 12 + 1)
                for n in active_ids
            ],
        )
        assert_same_rows(
            STREAMING_JOBS[name](spark, data_dir, str(output_dir)).collect(),
            get_expected_rows(data_dir, name).fetchall(),
        )
        return sum(
            pq.read_metadata(path).num_rows for path in output_dir.rglob("*.parquet")
        )

    # stream_clean_activity uses static members. Other jobs get five new ones with pending activity.
    new_member_ids = [] if name == "stream_clean_activity" else range(1000, 1005)
    baseline_count = ingest_and_count_stored_rows(range(1000), range(2000))
    assert (
        ingest_and_count_stored_rows(new_member_ids, range(20)) - baseline_count <= 35
    )


def test_deltas_are_compacted_when_comparable_in_size_to_earlier_data(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    store = Store(spark, str(tmp_path))
    partition_counts = []
    for batch_size in (100, 5, 5, 5, 5, 40, 60):
        upsert_rows(
            store, "t", spark.range(batch_size).selectExpr("id", "1L AS n"), sum_by_id
        )
        store.publish()
        store = Store(spark, str(tmp_path))
        partition_counts.append(len(store.parts("t")))
        assert (
            read_upserted(store, "t", sum_by_id).filter("id = 0").first().n
            == store.release
        )
    assert partition_counts == [1, 2, 3, 4, 2, 3, 1]
