"""Tests for the state persisted by maintenance jobs, including after interruptions and reruns."""

from datetime import date

import pytest

from milekeeper.errors import IntegrityError
from milekeeper.plans.loading.warehouse import overwrite_table
from milekeeper.plans.maintenance import deletion, merge, queries, refresh, renumbering
from milekeeper.schema import ACTIVITY, LOYALTY
from milekeeper.sources.store import Store
from tests.support import (
    add_parquet_file,
    create_input_df,
    make_member,
    month,
    make_raw_member,
    make_raw_activity,
    collect_sorted_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2021, month_number, 1) for month_number in (1, 2, 3))
KEY_CHANGES = [
    (1, 50),
    (1, 101),
    (2, 3),
    (3, 200),
    (4, 200),
    (101, 102),
    (5, 5),
    (None, 9),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("maintenance"),
        loaded_members=[make_member(member_id) for member_id in (1, 2, 3, 4)],
        loaded_activity=[month(1, JANUARY), month(1, FEBRUARY), month(2, FEBRUARY)],
        raw_members=[
            make_raw_member(1, 1),
            make_raw_member(2, 2, city="Moved"),
            make_raw_member(3, 5),
            make_raw_member(4, 6, clv="-1"),
        ],
        raw_activity=[
            make_raw_activity(1, 1, 2021, 2, flights=4),
            make_raw_activity(2, 5, 2021, 3),
            make_raw_activity(3, 6, 2021, 1),
            make_raw_activity(4, 2, 2021, 1, distance="3e9"),
        ],
        key_changes=[
            {"change_id": i, "old_number": old, "new_number": new}
            for i, (old, new) in enumerate(KEY_CHANGES)
        ],
        delete_requests=[{"request_id": n, "loyalty_number": n} for n in (1, 4, 4, 9)],
    )


def test_merge_members_is_idempotent(spark, data, tmp_path):
    def merge_and_get_actions():
        merged_df = queries.merge_members(spark, data, str(tmp_path))
        return [
            action
            for _, action in collect_sorted_rows(
                merged_df, "loyalty_number", "merge_action"
            )
        ]

    assert merge_and_get_actions() == [
        "unchanged",
        "updated",
        "kept",
        "kept",
        "inserted",
    ]
    assert merge_and_get_actions() == [
        "unchanged",
        "unchanged",
        "kept",
        "kept",
        "unchanged",
    ]
    rejected_df = Store(spark, str(tmp_path)).read("refused_loyalty")
    assert collect_sorted_rows(rejected_df, "loyalty_number", "outcome") == [
        (6, "null_value")
    ]


def test_merge_rewrites_only_affected_partitions_without_double_counting(
    spark, data, tmp_path, monkeypatch
):
    def interrupt(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(queries, "publish_tables", interrupt)
        queries.refresh_monthly_trend(spark, data, str(tmp_path))

    assert collect_sorted_rows(
        queries.refresh_monthly_trend(spark, data, str(tmp_path))
    ) == [
        (2021, 1, 1, 100, 0, 0, 0),
        (2021, 2, 5, 200, 3, 0, 1),
        (2021, 3, 1, 100, 1, 100, 1),
    ]
    first_snapshot = Store(spark, str(tmp_path))
    assert collect_sorted_rows(
        first_snapshot.read("refused_activity"), "loyalty_number", "outcome"
    ) == [
        (2, "out_of_bounds"),
        (6, "no_member"),
    ]

    rerun_df = queries.refresh_monthly_trend(spark, data, str(tmp_path))
    second_snapshot = Store(spark, str(tmp_path))
    assert set(
        collect_sorted_rows(
            rerun_df, "flights_change", "distance_change", "changed_rows"
        )
    ) == {(0, 0, 0)}
    assert collect_sorted_rows(
        second_snapshot.read(merge.TREND)
    ) == collect_sorted_rows(first_snapshot.read(merge.TREND))
    assert (
        second_snapshot.folders("activity", ["202101"])
        == first_snapshot.folders("activity", ["202101"])
        != []
    )


def test_clean_activity_merges_into_empty_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    overwrite_table(
        store, LOYALTY, create_input_df(spark, "loaded_members", [make_member(1)])
    )
    overwrite_table(store, ACTIVITY, create_input_df(spark, "loaded_activity", []))
    for activity_date, flights in ((JANUARY, 1), (MARCH, 2), (JANUARY, 3)):
        merge.merge_activity(
            store,
            create_input_df(
                spark, "loaded_activity", [month(1, activity_date, flights)]
            ),
        )
    merged_rows = collect_sorted_rows(
        store.read("activity"), "activity_date", "total_flights"
    )
    assert merged_rows == [(JANUARY, 3), (MARCH, 2)]


def test_cascade_rekey_is_idempotent(spark, data, tmp_path):
    for _ in range(2):
        activity_df = queries.cascade_rekey(spark, data, str(tmp_path))
        key_pairs = collect_sorted_rows(
            activity_df, "loyalty_number", "previous_number"
        )
        assert key_pairs == [(2, 2), (101, 1), (101, 1)]

    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read("loyalty"), "loyalty_number") == [
        (2,),
        (3,),
        (4,),
        (101,),
    ]
    assert [
        row[-1] for row in collect_sorted_rows(store.read(renumbering.DECISIONS))
    ] == [
        "superseded",
        "applied",
        "number_taken",
        "number_contested",
        "number_contested",
        "unknown_member",
        "same_number",
        "missing_number",
    ]


def test_later_rekey_batch_skips_processed_requests(spark, tmp_path):
    data_dir = write_tables(tmp_path, loaded_members=[make_member(1), make_member(2)])
    for requests in ([(1, 1, 101), (2, 101, 102)], [(3, 2, 202)]):
        columns = ("change_id", "old_number", "new_number")
        add_parquet_file(
            data_dir,
            "key_changes",
            [dict(zip(columns, request)) for request in requests],
        )
        queries.cascade_rekey(spark, data_dir, f"{data_dir}/output")
    members_df = Store(spark, f"{data_dir}/output").read("loyalty")
    assert collect_sorted_rows(members_df, "loyalty_number") == [(101,), (202,)]


def test_rekey_publishes_nothing_on_key_violation(spark, data, tmp_path, monkeypatch):
    conflicting_change_df = spark.sql(
        "SELECT 1L AS old_number, 3L AS new_number, 'applied' AS outcome"
    )
    monkeypatch.setattr(renumbering, "decide_changes", lambda *_: conflicting_change_df)
    with pytest.raises(IntegrityError, match="loyalty"):
        queries.cascade_rekey(spark, data, str(tmp_path))
    assert Store(spark, str(tmp_path)).tables == []


def test_delete_is_blocked_for_members_with_activity(spark, data, tmp_path):
    expected = [(1, "blocked", 1, 2), (4, "deleted", 1, 0), (9, "unknown", 1, 0)]
    for _ in range(2):
        assert (
            collect_sorted_rows(queries.restrict_delete(spark, data, str(tmp_path)))
            == expected
        )

    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read("loyalty"), "loyalty_number") == [
        (1,),
        (2,),
        (3,),
    ]
    assert (
        store.read("activity").count(),
        collect_sorted_rows(store.read(deletion.DECISIONS)),
    ) == (3, expected)


def test_rejected_rows_are_quarantined_per_extract(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    overwrite_table(store, LOYALTY, create_input_df(spark, "loaded_members", []))
    overwrite_table(store, ACTIVITY, create_input_df(spark, "loaded_activity", []))
    for member_id in (1, 2, 1):
        merge.merge_members(
            store,
            create_input_df(spark, "loaded_members", [make_member(member_id, clv=-1)]),
        )
        merge.merge_activity(
            store, create_input_df(spark, "loaded_activity", [month(member_id, MARCH)])
        )
    for table in ("refused_loyalty", "refused_activity"):
        assert collect_sorted_rows(store.read(table), "loyalty_number") == [(1,), (2,)]


def test_reinserted_member_is_deleted_again(spark, data, tmp_path):
    queries.restrict_delete(spark, data, str(tmp_path))
    store = Store(spark, str(tmp_path))
    merge.merge_members(
        store, create_input_df(spark, "loaded_members", [make_member(4)])
    )
    store.publish()

    assert (4, "deleted", 1, 0) in collect_sorted_rows(
        queries.restrict_delete(spark, data, str(tmp_path))
    )
    assert (4,) not in collect_sorted_rows(
        Store(spark, str(tmp_path)).read("loyalty"), "loyalty_number"
    )


def test_store_refresh_is_atomic_and_idempotent(spark, data, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_reports", interrupt)
        queries.store_refresh(spark, data, str(tmp_path))
    assert Store(spark, str(tmp_path)).tables == []

    for _ in range(2):
        summary_df = queries.store_refresh(spark, data, str(tmp_path))
        assert collect_sorted_rows(
            summary_df.drop("loyalty_card", "clv", "cancellation_date")
        ) == [
            (2, 2, "updated", 1, 0, 1, 100),
            (3, 3, "kept", 0, 0, 0, 0),
            (5, 5, "inserted", 1, 1, 1, 100),
            (101, 1, "unchanged", 2, 1, 5, 200),
        ]
    store = Store(spark, str(tmp_path))
    assert store.release == 1
    assert collect_sorted_rows(store.read("loyalty"), "loyalty_number") == [
        (2,),
        (3,),
        (5,),
        (101,),
    ]
    assert collect_sorted_rows(store.read("top_members"), "loyalty_number") == [
        (2,),
        (5,),
        (101,),
    ]
    audit_tables = [
        "refused_loyalty",
        "refused_activity",
        renumbering.DECISIONS,
        deletion.DECISIONS,
    ]
    assert [store.read(table).count() for table in audit_tables] == [1, 2, 8, 3]
