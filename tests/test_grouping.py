"""Tests that large inputs are aggregated in tasks of bounded size. All test data is synthetic."""

import re
from datetime import date
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, input_file_name, spark_partition_id

from milekeeper.jobs import discover_jobs
from milekeeper.operators import drift, grouping
from milekeeper.operators.changes import MERGE_ACTION, upsert
from milekeeper.operators.duplicates import collapse_to_grain, flag_duplicates
from milekeeper.plans.cleaning.audit import aggregate_raw_activity
from milekeeper.plans.loading import export
from milekeeper.plans.loading.load import load_table
from milekeeper.plans.maintenance import merge
from milekeeper.schema import (
    ACTIVITY,
    ACTIVITY_FEED,
    LOYALTY,
    MEASURES,
    MEMBER,
    Field,
    Table,
)
from milekeeper.sources.store import Store
from milekeeper.streaming import activity as streaming
from tests.support import (
    to_multiset,
    get_expected_rows,
    create_input_df,
    make_member,
    month,
    make_raw_member,
    make_raw_activity,
    write_tables,
)

ROWS_PER_TASK = 100


@pytest.fixture
def divide(monkeypatch):
    """Return a function that forces large-input partitioning on small tables.

    The function returns a list that records (task count, hot key count) for each partition plan.
    """

    def force_partitioning():
        partition_plans = []
        original_planner = grouping._tasks_and_hot_keys

        def spy_planner(sample, keys):
            num_tasks, hot_keys = original_planner(sample, keys)
            partition_plans.append((num_tasks, len(hot_keys)))
            return num_tasks, hot_keys

        monkeypatch.setattr(grouping, "_SMALL_BYTES", 0)
        monkeypatch.setattr(grouping, "_ROWS_PER_TASK", ROWS_PER_TASK)
        monkeypatch.setattr(grouping, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(grouping, "_tasks_and_hot_keys", spy_planner)
        return partition_plans

    return force_partitioning


def get_max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_low_precision_decimals_are_summed_as_integers_without_precision_loss(
    spark, capsys
):
    amounts = {
        "short": ["1", "0.125", "99999", "-99999", None],
        "long": ["999999999999999999.9999999999"] * 3,
        "both": ["2.5", "0.0000000001", "99999.9996", "-100000", "1e17"],
    }
    rows = [
        (key, value and Decimal(value))
        for key, values in amounts.items()
        for value in values
    ]
    df = spark.createDataFrame(
        [*rows, ("none", None)], "k string, amount decimal(28,10)"
    )
    totals_df = collapse_to_grain(df, ["k"], ["amount"])
    totals_df.explain()
    assert "sum(UnscaledValue(" in capsys.readouterr().out
    with localcontext(prec=38):
        expected = {
            key: sum(Decimal(value or 0) for value in values)
            for key, values in amounts.items()
        }
    assert dict(totals_df.collect()) == expected | {"none": None}
    assert totals_df.dtypes == [("k", "string"), ("amount", "decimal(38,10)")]


def test_hot_and_null_keys_are_preaggregated_before_shuffle(spark, divide):
    partition_plans = divide()
    key_expr = "CASE WHEN id < 400 THEN id WHEN id % 2 = 0 THEN 7 END AS k"
    df = spark.range(2000).selectExpr(key_expr, "1L AS n")
    totals = collapse_to_grain(df, ["k"], ["n"]).collect()
    assert (len(totals), partition_plans) == (401, [(20, 2)])
    assert dict(totals) == dict.fromkeys(range(400), 1) | {7: 801, None: 800}


def test_csv_activity_is_aggregated_in_bounded_tasks(spark, divide, tmp_path):
    records = [f"{member_id},2024,1,1,-5,0.125,0,0" for member_id in range(500)] * 2
    (tmp_path / "activity.csv").write_text(
        "\n".join([",".join(ACTIVITY_FEED.headers), *records])
    )
    partition_plans = divide()
    extract = export.open_extract(spark, str(tmp_path), [ACTIVITY_FEED])
    (raw_df,) = export.read_extract(extract)
    aggregated_df = aggregate_raw_activity(
        raw_df, spark.range(300).toDF(MEMBER), export.activity_sample(extract)
    )
    actual_df = aggregated_df.select(
        MEMBER,
        "is_member",
        "copies",
        "negative_distance_values",
        "distance",
        "points_accumulated",
    )
    assert sorted(actual_df.collect()) == [
        (n, n < 300, 2, 2, None, 0.25) for n in range(500)
    ]
    assert partition_plans == [(10, 0)]


def test_mixed_precision_values_sum_exactly_per_month(spark):
    raw_values = [
        "99999.999",
        "100000",
        "0.0005",
        "+2",
        " 3 ",
        "1e1",
        "-4",
        "x",
        "0.0056",
    ]
    rows = [
        make_raw_activity(row_id, 1, 2024, 1, earned=value)
        for row_id, value in enumerate(raw_values)
    ]
    aggregated_df = aggregate_raw_activity(
        create_input_df(spark, "raw_activity", rows), spark.range(2).toDF(MEMBER)
    )
    actual_df = aggregated_df.select(
        "points_accumulated", "negative_points_accumulated_values", "distance"
    )
    assert actual_df.collect() == [(Decimal("200015.01"), 1, 900)]


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write a skewed dataset: 900 rows over 480 member-months, with a third on one hot key."""
    member_months = [
        (member_id, 2024, m) for member_id in range(1, 41) for m in range(1, 13)
    ]
    activity_keys = member_months + member_months[:120] + [(1, 2024, 1)] * 300
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        raw_members=[
            make_raw_member(member_id, member_id) for member_id in range(1, 36)
        ],
        raw_activity=[
            make_raw_activity(
                row_id, *key, earned=("10.5", "0.00251", "-3")[row_id % 7 % 3]
            )
            for row_id, key in enumerate(activity_keys)
        ],
        loaded_members=[make_member(member_id) for member_id in range(1, 21)],
        loaded_activity=[
            month(member_id, date(2024, 1, 1)) for member_id in range(1, 21)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_activity",
        "clean_activity",
        "merge_activity",
        "refresh_monthly_trend",
        "extract_drift",
        "collapse_to_grain",
        "round_measures",
        "stream_clean_activity",
    ],
)
def test_jobs_repartition_large_activity_without_changing_results(
    spark, unbroadcast, busy, divide, name
):
    job = discover_jobs()[name]
    expected = to_multiset(job(spark, busy).collect())
    partition_plans = divide()
    assert to_multiset(job(unbroadcast, busy).collect()) == expected
    assert partition_plans == [(9, 1)]


def test_duplicate_keys_are_flagged_in_bounded_tasks(spark, divide):
    partition_plans = divide()
    flagged_df = flag_duplicates(
        spark.range(1000).selectExpr("id % 990 AS k", "id"), ["k"], "id"
    )
    assert sorted(row.id for row in flagged_df.filter("is_repeat").collect()) == list(
        range(990, 1000)
    )
    assert partition_plans == [(10, 0)]


def test_activity_joins_members_without_sort(unbroadcast, busy, capsys):
    discover_jobs()["clean_activity"](unbroadcast, busy).explain()
    assert "Sort" not in capsys.readouterr().out


@pytest.mark.parametrize("size", [1000, 4000])
def test_groups_per_task_stay_bounded_as_input_grows(spark, divide, size):
    divide()
    totals_df = collapse_to_grain(
        spark.range(size).selectExpr("-id AS k", "1L AS n"), ["k"], ["n"]
    )
    assert get_max_partition_rows(totals_df) < 1.5 * ROWS_PER_TASK


def test_task_count_is_capped_to_avoid_map_side_buffering_until_reducers_are_full(
    spark, divide
):
    partition_plans = divide()
    totals_df = collapse_to_grain(
        spark.range(30_000).selectExpr("-id AS k", "1L AS n"), ["k"], ["n"]
    )
    assert partition_plans == [(200, 0)]
    assert totals_df.agg(count("*"), F.sum("n")).first() == (30_000, 30_000)
    sizes = [0, 101, 200_000, 5_000_000]
    assert [grouping.task_count(spark, size) for size in sizes] == [1, 2, 200, 5000]


@pytest.mark.parametrize("size", [1000, 4000])
def test_upsert_rows_per_task_stay_bounded_as_input_grows(spark, divide, size):
    divide()
    target_df = spark.range(size).selectExpr("-id AS k", "0L AS n")
    source_df = spark.range(size // 2, 2 * size).selectExpr("-id AS k", "id % 2 AS n")
    merged_df = upsert(target_df, source_df, ["k"])
    assert get_max_partition_rows(merged_df) < 1.5 * ROWS_PER_TASK
    expected = {
        "kept": size // 2,
        "unchanged": size // 4,
        "updated": size // 4,
        "inserted": size,
    }
    assert dict(merged_df.groupBy(MERGE_ACTION).count().collect()) == expected


def test_distinct_values_are_ranked_in_bounded_range_buckets(
    spark, divide, monkeypatch
):
    divide()
    staged_dfs, original_stage = [], drift.stage
    monkeypatch.setattr(
        drift,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    table = Table(
        "amounts", key=("id",), fields=(Field("id", "bigint"), Field("n", "int"))
    )
    stored_df, extract_df = (
        spark.range(4000).selectExpr("id", f"id + {offset} AS n")
        for offset in (0, 1000)
    )
    result = drift.column_drift(stored_df, extract_df, table).first()
    assert (result.new_values, result.drift) == (1000, 0.25)
    (bucketed_df,) = [df for df in staged_dfs if {"band", "number"} <= set(df.columns)]
    assert (
        bucketed_df.groupBy("band").count().agg(F.max("count")).first()[0]
        < 2 * ROWS_PER_TASK
    )


def test_activity_shuffle_excludes_wide_decimal_columns(spark, busy, divide, capsys):
    divide()
    discover_jobs()["round_measures"](spark, busy).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchanges
    assert not set(re.findall(r"(\w+)#", " ".join(exchanges))) & set(MEASURES)


def test_streaming_activity_joins_members_without_sort(
    unbroadcast, busy, monkeypatch, capsys
):
    original_add = streaming._add_to_months

    def explain_and_add(store, totals_df):
        totals_df.explain()
        original_add(store, totals_df)

    monkeypatch.setattr(streaming, "_add_to_months", explain_and_add)
    assert (
        discover_jobs()["stream_clean_activity"](unbroadcast, busy).count() == 35 * 12
    )
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_monthly_trend_refresh_merges_in_bounded_tasks(
    spark, busy, divide, monkeypatch
):
    max_partition_sizes = []
    original_write_parts = Store.write_parts

    def spy_write_parts(store, table, df, part):
        if MERGE_ACTION in df.columns:
            max_partition_sizes.append(get_max_partition_rows(df))
        return original_write_parts(store, table, df, part)

    divide()
    monkeypatch.setattr(Store, "write_parts", spy_write_parts)
    trend_df = discover_jobs()["refresh_monthly_trend"](spark, busy)
    assert to_multiset(trend_df.collect()) == to_multiset(
        get_expected_rows(busy, "refresh_monthly_trend").fetchall()
    )
    assert max(max_partition_sizes) < 1.5 * ROWS_PER_TASK


def count_rows_per_file(df):
    return [row["count"] for row in df.groupBy(input_file_name()).count().collect()]


@pytest.mark.parametrize("size", [300, 1200])
def test_monthly_partitions_are_written_in_bounded_tasks(spark, divide, tmp_path, size):
    def create_activity_df(*months):
        rows = [
            month(member_id, date(2024, m, 1))
            for member_id in range(1, size + 1)
            for m in months
        ]
        return create_input_df(spark, "loaded_activity", rows)

    store = Store(spark, str(tmp_path))
    members_df = create_input_df(
        spark,
        "loaded_members",
        [make_member(member_id) for member_id in range(1, size + 1)],
    )
    store.write_all(loyalty=members_df, activity=create_activity_df(1, 2))
    merge.start_monthly_trend(store)
    divide()
    trend_df = merge.refresh_monthly_trend(
        store, merge.merge_activity(store, create_activity_df(2, 3))
    )
    assert dict(trend_df.select("activity_month", "changed_rows").collect()) == {
        1: 0,
        2: 0,
        3: size,
    }
    for partition in ("202401", "202402", "202403"):
        rows_per_file = count_rows_per_file(store.read(ACTIVITY.name, [partition]))
        assert sum(rows_per_file) == size and max(rows_per_file) < 1.5 * ROWS_PER_TASK


def test_skewed_and_null_partitions_produce_balanced_tasks_and_few_files(spark, divide):
    divide()
    partition_expr = expr("CASE WHEN id < 1000 THEN -1 WHEN id < 1600 THEN id % 30 END")
    repartitioned_df = grouping.repartition_for_write(spark.range(2000), partition_expr)
    assert sorted(row.id for row in repartitioned_df.collect()) == list(range(2000))
    assert get_max_partition_rows(repartitioned_df) < 1.5 * ROWS_PER_TASK
    assert (
        repartitioned_df.select(spark_partition_id(), partition_expr).distinct().count()
        < 20 + 32
    )
    assert (
        len(
            grouping.repartition_for_write(
                spark.range(2000), partition_expr, spark.range(500)
            ).collect()
        )
        == 2000
    )


def test_rejected_duplicates_are_written_in_bounded_tasks(spark, divide, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(
        LOYALTY.name, create_input_df(spark, "loaded_members", [make_member(1)])
    )
    single_row_df = create_input_df(
        spark, "loaded_activity", [month(1, date(2024, 1, 1))]
    )
    divide()
    load_table(
        store, ACTIVITY, spark.range(1000).toDF("row_id").crossJoin(single_row_df)
    )
    assert [store.read(name).count() for name in ("activity", "refused_activity")] == [
        1,
        999,
    ]
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "activity")
    )
    assert max(count_rows_per_file(written_df)) < 1.5 * ROWS_PER_TASK
