"""Test analytics and data quality jobs on ties and boundary values against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from milekeeper.jobs import discover_jobs
from tests.support import (
    get_expected_rows,
    make_member,
    month,
    make_raw_member,
    make_raw_activity,
    parse_raw_rows,
    collect_sorted_rows,
    write_tables,
)

JOBS = discover_jobs()


def month_start(month_number, year=2021):
    return date(year, month_number, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    )


def test_equal_values_get_equal_rfm_scores(run):
    members = [
        make_member(n, clv=clv) for n, clv in enumerate([10, 10, 30, 40, 50, 99], 1)
    ]
    flight_counts = [
        (1, 1, 1),
        (2, 2, 5),
        (3, 2, 5),
        (4, 2, 5),
        (5, 1, 4),
        (5, 5, 4),
        (6, 6, 0),
        (7, 5, 9),
    ]
    activity = [month(n, month_start(m), flights) for n, m, flights in flight_counts]
    assert run("rfm_segments", loaded_members=members, loaded_activity=activity) == [
        (1, 5, 1, 1, 1, 1),
        (2, 4, 5, 2, 2, 1),
        (3, 4, 5, 2, 2, 3),
        (4, 4, 5, 2, 2, 4),
        (5, 1, 8, 5, 5, 5),
    ]


def test_clv_deciles_break_ties_by_loyalty_number(run):
    members = [make_member(n, clv=10) for n in range(3, 12)]
    members += [
        make_member(1, clv=10),
        make_member(2, clv=10, cancellation_date=month_start(1)),
        make_member(12, clv=50),
    ]
    deciles = run("clv_deciles", loaded_members=members)
    assert [row[1] for row in deciles] == [2, 1, 1, 1, 1, 2, 1, 1, 1, 1]
    assert deciles[:2] == [(1, 2, 10, 50, 60, 37.5, 0), (2, 1, 10, 10, 10, 6.25, 100)]


def test_same_month_cancellation_churns_at_cohort_age_zero(run):
    cancellation_dates = [month_start(1), month_start(3), None]
    members = [
        make_member(n, enrollment_date=month_start(1), cancellation_date=d)
        for n, d in enumerate(cancellation_dates)
    ]
    members.append(make_member(3, enrollment_date=month_start(3)))
    assert run("cohort_retention", loaded_members=members) == [
        (month_start(1), 0, 3, 2, Decimal("66.67")),
        (month_start(1), 1, 3, 2, Decimal("66.67")),
        (month_start(1), 2, 3, 1, Decimal("33.33")),
        (month_start(3), 0, 1, 1, 100),
    ]


def test_inactivity_spell_requires_three_months_in_observation_window(run):
    members = [
        make_member(1),
        make_member(2, cancellation_date=month_start(4)),
        make_member(3),
    ]
    flight_counts = [
        (1, 1, 1),
        (1, 4, 1),
        (1, 6, 0),
        (1, 8, 1),
        (2, 1, 1),
        (2, 9, 1),
        (3, 10, 0),
    ]
    activity = [month(n, month_start(m), flights) for n, m, flights in flight_counts]
    assert run(
        "inactivity_spells", loaded_members=members, loaded_activity=activity
    ) == [
        (1, month_start(5), month_start(7), 3, True),
        (2, month_start(2), month_start(4), 3, False),
    ]


def test_campaign_members_share_controls_matched_on_month_and_card(run):
    members = [
        make_member(1),
        make_member(2, loyalty_card="BLUE", enrollment_type="regular"),
        make_member(3, enrollment_type="Offer"),
        make_member(4, enrollment_type="offer"),
        make_member(5, enrollment_type="Offer", loyalty_card="Gold"),
        make_member(6, enrollment_type="Prize", enrollment_date=month_start(2, 2020)),
    ]
    activity = [
        month(n, month_start(1), flights)
        for n, flights in ((1, 4), (3, 5), (4, 1), (5, 90))
    ]
    assert run(
        "campaign_matched_lift", loaded_members=members, loaded_activity=activity
    ) == [
        ("Offer", 3, 2, 3.0, 2.0, 1.5),
        ("Prize", 1, 0, None, None, None),
    ]


def test_enrollment_lift_uses_same_months_of_prior_year_as_baseline(run):
    enrollment_dates = [
        month_start(2, 2020),
        month_start(2, 2020),
        month_start(4, 2020),
        month_start(2),
    ]
    members = [
        make_member(n, enrollment_date=d) for n, d in enumerate(enrollment_dates)
    ] + [
        make_member(5, enrollment_type="Offer", enrollment_date=month_start(2)),
        make_member(
            6,
            enrollment_type="offer",
            enrollment_date=month_start(3),
            cancellation_date=month_start(3),
        ),
        make_member(7, enrollment_type="Prize", enrollment_date=month_start(9)),
    ]
    assert run("campaign_enrollment_lift", loaded_members=members) == [
        ("Offer", 2, 2, 1, 3, 2, 50),
        ("Prize", 1, 1, 1, 1, 0, None),
    ]


def test_points_are_redeemed_fifo_and_overdrafts_repaid(run):
    activity = [
        month(1, month_start(1), earned=100),
        month(1, month_start(2), earned=50),
        month(1, month_start(4), earned=-7, redeemed=120, cost=34),
        month(2, month_start(2), earned=10, redeemed=40, cost=6),
        month(2, month_start(4), earned="30.50"),
    ]
    assert run("points_liability", loaded_activity=activity) == [
        (month_start(1), month_start(1), 100, 1, None),
        (month_start(2), month_start(1), 100, 1, 15),
        (month_start(2), month_start(2), 50, 1, 7.5),
        (month_start(3), month_start(1), 100, 1, 15),
        (month_start(3), month_start(2), 50, 1, 7.5),
        (month_start(4), month_start(2), 30, 1, 7.5),
        (month_start(4), month_start(4), 0.5, 1, 0.125),
    ]


def test_drift_of_categorical_numeric_and_all_null_columns(run):
    loaded_members = [
        make_member(n, city=city, clv=10 * n)
        for n, city in enumerate(["É", "e", "B", "B"], 1)
    ]
    raw_members = [
        make_raw_member(1, 1, city="E", clv="40"),
        make_raw_member(2, 9, city="New", clv="40.01"),
    ]
    drift = {
        row[1]: row[2:]
        for row in run(
            "extract_drift", loaded_members=loaded_members, raw_members=raw_members
        )
    }
    assert len(drift) == 18
    assert drift["city"] == (4, 2, 0, 0, 1, 0.5)
    assert drift["clv"] == (4, 2, 0, 0, 1, 0.75)
    assert drift["enrollment_date"] == (4, 2, 0, 0, 0, 0)
    assert drift["cancellation_date"] == (0, 0, 4, 2, None, None)


def test_not_null_check_flags_unparseable_but_not_negative_values(run):
    raw_members = [
        make_raw_member(1, "x", city=" NA ", salary="-1"),
        make_raw_member(2, 2, city="NA", enrollment_month="13"),
    ]
    results = run("check_not_null", raw_members=raw_members)
    assert len(results) == 27
    violations = [row[1:] for row in results if row[2]]
    assert violations == [
        ("city", 1, 2),
        ("enrollment_date", 1, 2),
        ("loyalty_number", 1, 2),
    ]


def test_primary_keys_are_compared_after_casting_and_normalization(run):
    raw_members = [
        make_raw_member(i, key)
        for i, key in enumerate(["1", "1.0", "+1", "2", "x", "x"])
    ]
    entries = parse_raw_rows("raw_dictionary", ",early,a\nT,é,a\n,E,b\nU,e,c")
    assert run(
        "check_primary_key", raw_members=raw_members, raw_dictionary=entries
    ) == [
        ("activity", 0, 0, 0, 0),
        ("calendar", 0, 0, 0, 0),
        ("dictionary", 1, 1, 1, 2),
        ("loyalty", 2, 1, 2, 3),
    ]


def test_foreign_key_check_allows_null_keys_and_incomplete_parents(run):
    assert run(
        "check_foreign_key",
        raw_members=[
            make_raw_member(1, 1, city=None),
            make_raw_member(2, 1, city=None),
        ],
        raw_activity=[
            make_raw_activity(i, key, 2024, 1) for i, key in enumerate([1, 2, 2, "x"])
        ],
        loaded_members=[make_member(2)],
        loaded_activity=[month(2, month_start(1))],
    ) == [
        ("loaded_activity", "loaded_members", 0, 0, True),
        ("raw_activity", "loaded_members", 1, 1, False),
        ("raw_activity", "raw_members", 2, 1, False),
    ]


def test_rules_allow_zero_values_and_same_month_cancellation(run):
    raw_members = [
        make_raw_member(
            1, 1, salary="-0", clv="0", cancellation_year="2020", cancellation_month="1"
        ),
        make_raw_member(
            5, 2, salary="-0.001", cancellation_year="2019", cancellation_month="12"
        ),
        make_raw_member(3, 2, salary="-1"),
    ]
    results = run("check_rules", raw_members=raw_members)
    assert len(results) == 8
    assert [row[1:] for row in results if row[2]] == [
        ("cancellation_date", 1, 5),
        ("salary", 2, 3),
    ]


def test_type_bounds_are_inclusive(run):
    raw_members = [
        make_raw_member(1, 1, city=f" {'😀' * 100} ", salary="9999999999.994"),
        make_raw_member(2, 2, city="x" * 101, salary="9999999999.995"),
    ]
    distances = ["2147483647.4", "2147483647.5", "-2147483648.5", "-2147483649"]
    raw_activity = [
        make_raw_activity(i, 1, 2024, 1, distance=d) for i, d in enumerate(distances)
    ]
    entries = parse_raw_rows(
        "raw_dictionary", f"T,a,x{'é' * 32_767}\nT,b,{'é' * 32_768}"
    )
    results = run(
        "check_type_bounds",
        raw_members=raw_members,
        raw_activity=raw_activity,
        raw_dictionary=entries,
    )
    assert len(results) == 19
    violations = [row[1:] for row in results if row[2]]
    assert violations == [
        ("distance", 2),
        ("description", 1),
        ("city", 1),
        ("salary", 1),
    ]


def test_only_loadable_dictionary_entries_conflict(run):
    entries = parse_raw_rows(
        "raw_dictionary", "t,f,\nt,f,x\nt,g,x\nT,G,x\nt,h,x\nt,h,y\nt,h,\\N"
    )
    assert run("dictionary_conflicts", raw_dictionary=entries) == [
        ("T", "G", 2, 3, False),
        ("t", "h", 2, 5, True),
    ]


def test_dictionary_conflicts_match_duplicate_key_rejections(spark, sample):
    duplicate_count = sum(
        row.entry_count - 1
        for row in JOBS["dictionary_conflicts"](spark, sample).collect()
    )
    assert ("dictionary", "duplicate_key", duplicate_count) in get_expected_rows(
        sample, "load_outcomes"
    ).fetchall()
