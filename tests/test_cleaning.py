"""Test cleaning and the standard reports against hand-computed results."""

from datetime import date

import pytest

from milekeeper.errors import SchemaError
from milekeeper.plans.cleaning import activity, members, queries
from milekeeper.plans.quality.queries import rejected_rows
from milekeeper.plans.reports import standard
from milekeeper.plans.reports.totals import member_totals
from milekeeper.sources.scratch import stage
from milekeeper.sources.store import Store
from tests.support import (
    create_input_df,
    make_member,
    month,
    make_raw_member,
    make_raw_activity,
    collect_sorted_rows,
    write_tables,
)
from tests.worked_example import make_raw_tables


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("extract"), **make_raw_tables())


@pytest.fixture(scope="module")
def clean_members(spark, extract):
    return stage(queries.clean_members(spark, extract))


@pytest.fixture(scope="module")
def clean_activity(spark, extract):
    return stage(queries.clean_activity(spark, extract))


@pytest.fixture(scope="module")
def totals(clean_members, clean_activity):
    return member_totals(clean_members, clean_activity)


def format_rows(rows):
    return [" ".join(map(str, row)) for row in rows]


def test_clean_members(clean_members):
    columns = [
        "loyalty_number",
        "city",
        "salary",
        "clv",
        "enrollment_date",
        "cancellation_date",
    ]
    assert format_rows(collect_sorted_rows(clean_members, *columns)) == [
        "1 Toronto 40000.00 1000.50 2016-02-01 None",
        "2 Ottawa 60000.00 2000.25 2016-05-01 2018-03-01",
        "3 Montreal 60000.00 3000.00 2017-01-01 None",
        "4 Laval 80000.00 None 2017-06-01 2017-06-01",
        "5 Banff 81000.00 5000.00 2018-03-01 None",
        "6 London 74000.00 700.00 2015-01-01 None",
    ]


def test_clean_activity(clean_activity):
    assert format_rows(collect_sorted_rows(clean_activity)) == [
        "1 2017-01-01 4 2000 201.00 0 0.00",
        "1 2017-02-01 1 500 50.00 40 7.20",
        "2 2017-01-01 2 4 10.12 0 0.00",
        "3 2018-01-01 3 900 90.00 10 1.80",
        "4 2018-01-01 0 0 0.00 5 0.90",
    ]


def test_clean_calendar(spark, extract):
    assert format_rows(collect_sorted_rows(queries.clean_calendar(spark, extract))) == [
        "2018-05-17 2018-01-01 2018-04-01 2018-05-01",
        "2018-05-18 2018-01-01 None 2018-05-01",
    ]


def test_clean_dictionary(spark, extract):
    entries = collect_sorted_rows(
        queries.clean_dictionary(spark, extract), "table_name", "field"
    )
    assert format_rows(entries) == [
        "People Member",
        "People Town",
        "Trips Length",
        "Trips Member",
    ]


def test_audit_writes_single_csv_file_in_fixed_order(spark, extract, tmp_path):
    audit_df = queries.cleaning_audit(spark, extract, str(tmp_path))
    counts = [row["count"] for row in audit_df.collect()]
    assert counts == [3, 2, 1, 1, 1, 1, 4, 1] + [1, 1, 1, 1, 1, 1, 2, 2] + [1, 0, 1, 0]
    (csv_path,) = tmp_path.rglob("*.csv")
    assert csv_path.read_text().splitlines()[:2] == [
        "table_name,check,count",
        "loyalty,duplicate_loyalty_number_rows_before,3",
    ]


def test_rejected_rows_preserve_raw_values(spark, extract, tmp_path):
    rejected_rows(spark, extract, str(tmp_path))
    store = Store(spark, str(tmp_path))
    columns = ("row_id", "loyalty_number", "city", "reason")
    assert collect_sorted_rows(store.read("rejected_loyalty"), *columns) == [
        (6, "2", "Kingston", "duplicate"),
        (7, "6", " ", "missing_field"),
        (9, "7", "Toronto", "invalid_date"),
        (10, "abc", "Toronto", "missing_key"),
        (11, "", "Toronto", "missing_key"),
    ]
    assert collect_sorted_rows(
        store.read("rejected_activity"), "row_id", "activity_month", "reason"
    ) == [
        (8, "1", "orphan"),
        (9, "1", "orphan"),
        (10, "13", "invalid_date"),
        (11, "1", "missing_key"),
    ]
    assert collect_sorted_rows(store.read("rejected_calendar"), "row_id", "reason") == [
        (2, "duplicate"),
        (3, "invalid_date"),
    ]
    assert collect_sorted_rows(store.read("rejected_dictionary")) == [
        (3, "", "Member", "Member key", "duplicate")
    ]


def test_missing_columns_raise_and_extra_columns_are_ignored(spark):
    raw_members_df = create_input_df(
        spark, "raw_members", [make_raw_member(1, 1)]
    ).selectExpr("*", "1 AS extra")
    raw_activity_df = create_input_df(
        spark, "raw_activity", [make_raw_activity(1, 1, 2020, 1)]
    ).selectExpr("*", "1 AS extra")
    clean_members_df = members.clean_members(raw_members_df)
    assert (
        "extra"
        not in clean_members_df.columns
        + activity.clean_activity(raw_activity_df, clean_members_df).columns
    )
    with pytest.raises(SchemaError, match="salary"):
        members.clean_members(raw_members_df.drop("salary"))
    with pytest.raises(SchemaError, match="distance"):
        activity.clean_activity(raw_activity_df.drop("distance"), clean_members_df)


def test_member_report_values_and_sort_order(clean_members):
    assert format_rows(standard.tier_value_profile(clean_members).collect()) == [
        "Gold 1 5000.00 81000.00 81000.00 81000.00",
        "Silver 2 3000.00 70000.00 60000.00 80000.00",
        "Blue 3 1233.58 58000.00 40000.00 74000.00",
    ]
    assert format_rows(standard.members_by_region(clean_members).collect()) == [
        "Ontario Male 2 1350.13",
        "Alberta Female 1 5000.00",
        "Ontario Female 1 1000.50",
        "Quebec Female 1 3000.00",
        "Quebec Male 1 None",
    ]
    assert format_rows(standard.cohort_churn(clean_members).collect()) == [
        "2015 1 0 0.00",
        "2016 2 1 50.00",
        "2017 2 1 50.00",
        "2018 1 0 0.00",
    ]


def test_activity_report_values_and_sort_order(clean_activity, totals):
    assert format_rows(standard.monthly_trend(clean_activity).collect()) == [
        "2017 1 6 2004",
        "2017 2 1 500",
        "2018 1 3 900",
    ]
    assert format_rows(standard.activity_by_tier(totals).collect()) == [
        "Blue 7 2504 834.67",
        "Silver 3 900 450.00",
    ]
    assert format_rows(standard.redemption_by_education(totals).collect()) == [
        "Bachelor 351.12 50 9.00 14.24",
        "College 0.00 5 0.90 None",
    ]
    assert format_rows(collect_sorted_rows(standard.active_vs_churned(totals))) == [
        "Active 4 2.67 113.67",
        "Churned 2 1.00 5.06",
    ]
    assert format_rows(standard.top_members(totals).collect()) == [
        "1 Toronto Ontario Blue 1000.50 5 2500",
        "3 Montreal Quebec Silver 3000.00 3 900",
        "2 Ottawa Ontario Blue 2000.25 2 4",
        "4 Laval Quebec Silver None 0 0",
    ]


def test_top_members_breaks_ties_by_lowest_loyalty_number(spark):
    tied_totals_df = member_totals(
        create_input_df(
            spark, "loaded_members", [make_member(number) for number in range(11)]
        ),
        create_input_df(
            spark,
            "loaded_activity",
            [month(number, date(2021, 1, 1)) for number in range(11)],
        ),
    )
    assert [
        row.loyalty_number for row in standard.top_members(tied_totals_df).collect()
    ] == list(range(10))
