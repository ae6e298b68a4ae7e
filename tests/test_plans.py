"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from milekeeper.jobs import discover_jobs
from milekeeper.operators.joins import anti_join_aggregated

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def static(spark):
    """Return a session with automatic broadcast joins and AQE disabled.

    Queries are planned as for large tables, and the full plan is available without execution.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture
def explained(static, sample, capsys):
    def explain_job(name, mode="simple"):
        JOBS[name](static, sample).explain(mode)
        return capsys.readouterr().out

    return explain_job


def test_reports_prune_unused_columns(explained):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explained("activity_by_tier", "formatted")
    )
    assert sorted(read_schemas) == [
        "loyalty_number:bigint,loyalty_card:string",
        "loyalty_number:bigint,total_flights:int,distance:int",
    ]


def test_filters_are_pushed_down_to_scan(explained):
    assert "GreaterThan(total_flights,0)" in explained("inactivity_spells", "formatted")


def test_top_members_avoids_global_sort(explained):
    plan = explained("top_members")
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize("name", ["clean_activity", "find_orphans", "activity_by_tier"])
def test_activity_is_partially_aggregated_before_first_shuffle_and_never_broadcast(
    explained, name
):
    plan_lines = explained(name).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and re.search("activity_year|total_flights", line)
    )
    shuffle_index = next(
        i for i in range(scan_index, 0, -1) if "Exchange" in plan_lines[i]
    )
    assert "partial_" in plan_lines[shuffle_index + 1]
    assert not any("Broadcast" in line for line in plan_lines)


def test_keys_are_deduplicated_before_anti_join(spark, capsys):
    keys_df = spark.range(100).selectExpr("id % 3 AS k").distinct()
    anti_join_aggregated(keys_df, spark.range(2).toDF("k"), "k").explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.mark.parametrize(
    "name",
    [
        "clean_strings",
        "dedupe_keep_first",
        "clean_activity",
        "clean_calendar",
        "typed_activity",
        "check_type_bounds",
        "activity_reconciliation",
        "duplicate_activity",
        "column_profile",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(explained, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(name, "codegen"))
    assert max(map(int, method_sizes)) < 8000
