"""Test sketches, sampling and chart data against exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from milekeeper.operators import ranks
from milekeeper.operators.profiling import estimate_quantiles, frequent_values
from milekeeper.plans.analytics import queries as analytics
from milekeeper.plans.analytics.segments import sample_members
from milekeeper.plans.quality import queries as quality
from milekeeper.sources.store import Store
from milekeeper.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    run_duckdb_query,
    collect_sorted_rows,
    statements,
)


@pytest.fixture(params=["large_sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


def select(data_dir, columns, statement_name, clauses=""):
    return run_duckdb_query(
        data_dir, f"SELECT {columns} FROM ({statements()[statement_name]}) {clauses}"
    ).fetchall()


def assert_near_rank(sorted_values, value, percentile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.005 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance
        <= len(sorted_values) * percentile / 100
        <= max_rank + tolerance
    )


def test_salary_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    salaries_by_group = defaultdict(list)
    salary_rows = select(
        data, "education, loyalty_card, salary", "member_records", "WHERE salary >= 0"
    )
    for education, card, salary in salary_rows:
        for group in (
            ("education", education),
            ("loyalty_card", card),
            ("overall", "all"),
        ):
            if group[1] is not None:
                salaries_by_group[group].append(salary)

    estimates = collect_sorted_rows(quality.approx_salary_quantiles(spark, data))
    assert [row[:3] for row in estimates] == [
        (*g, p) for g in sorted(salaries_by_group) for p in (25, 50, 75)
    ]
    for dimension, label, percentile, count, salary in estimates:
        assert count == len(salaries_by_group[dimension, label])
        assert_near_rank(
            sorted(salaries_by_group[dimension, label]), salary, percentile
        )


def test_quantiles_distinguish_decimals_beyond_double_precision(spark):
    values = [10**17 + Decimal(step).scaleb(-10) for step in range(400)]
    df = spark.createDataFrame(
        [("g", value) for value in values], "g string, v decimal(28,10)"
    )
    for row in estimate_quantiles(df, "g", "v", (25, 50, 75)).collect():
        assert_near_rank(values, row.v, row.quantile_pct)


def test_heavy_hitters(spark, data):
    keys = select(
        data, "loyalty_number", "activity_records", "WHERE loyalty_number IS NOT NULL"
    )
    exact_counts = Counter(key for (key,) in keys)
    estimated_counts = dict(quality.heavy_hitter_accounts(spark, data).collect())
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(keys)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.004 * len(keys)
        assert abs(estimate - exact_counts[key]) <= 0.001 * len(keys)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS key"
    )
    heavy_hitters_df = frequent_values(
        spark.range(1_000_000, numPartitions=7).selectExpr(key_expr), "key", 0.0045
    )
    assert collect_sorted_rows(heavy_hitters_df) == [(-1, pytest.approx(5000, abs=500))]


def test_flyer_estimates_are_within_five_percent(spark, data):
    flights, flyers = Counter(), defaultdict(set)
    clauses = "JOIN loaded_activity USING (loyalty_number) WHERE total_flights > 0"
    columns = "loyalty_number, loyalty_card, activity_date, total_flights"
    for loyalty_number, card, day, count in select(
        data, columns, "standard_members", clauses
    ):
        for period, months in (("month", 1), ("quarter", 3), ("year", 12)):
            key = (
                card,
                period,
                date(day.year, day.month - (day.month - 1) % months, 1),
            )
            flights[key] += count
            flyers[key].add(loyalty_number)

    estimates = collect_sorted_rows(analytics.approx_active_flyers(spark, data))
    assert {row[:3]: row[3] for row in estimates} == flights
    for row in estimates:
        assert row[4] == pytest.approx(len(flyers[row[:3]]), rel=0.05, abs=2)


def test_stratified_sample_takes_ten_percent_of_each_stratum(spark, data, tmp_path):
    clvs_by_stratum = defaultdict(list)
    sample_by_stratum = defaultdict(list)
    for card, status, clv in select(
        data, "loyalty_card, member_status, clv", "standard_members"
    ):
        clvs_by_stratum[card, status].append(clv)
    sampled_rows = analytics.stratified_member_sample(
        spark, data, str(tmp_path)
    ).collect()
    for row in sampled_rows:
        sample_by_stratum[row.loyalty_card, row.member_status].append(row)

    assert set(sample_by_stratum) == set(clvs_by_stratum)
    for stratum, rows in sample_by_stratum.items():
        population_clvs, sample_clvs = sorted(clvs_by_stratum[stratum]), sorted(
            row.clv for row in rows
        )
        n, k = len(population_clvs), len(sample_clvs)
        assert (k, {row.weight for row in rows}) == (math.ceil(n / 10), {n / k})
        cdf_diffs = [
            bisect_right(sample_clvs, clv) / k - bisect_right(population_clvs, clv) / n
            for clv in population_clvs
        ]
        assert max(map(abs, cdf_diffs)) <= 2.5 / math.sqrt(k)

    sampled_keys = {row.loyalty_number for row in sampled_rows}
    for table, source in (
        ("loyalty", "loaded_members"),
        ("activity", "loaded_activity"),
    ):
        expected_rows = [
            row
            for row in run_duckdb_query(data, f"FROM {source}").fetchall()
            if row[0] in sampled_keys
        ]
        assert_same_rows(
            Store(spark, str(tmp_path)).read(table).collect(), expected_rows
        )


def test_sample_depends_on_seed_not_partitioning(spark, sample, monkeypatch):
    members_df = read_table(spark, sample, "loaded_members")
    sampled_rows = collect_sorted_rows(sample_members(members_df, seed=1))
    assert collect_sorted_rows(sample_members(members_df, seed=2)) != sampled_rows
    monkeypatch.setattr(ranks, "VALUES_PER_TASK", 50)
    assert (
        collect_sorted_rows(sample_members(members_df.repartition(5, "city"), seed=1))
        == sampled_rows
    )


def test_presentation_figures_match_reports(spark, awkward):
    rows = analytics.presentation_extracts(spark, awkward).collect()
    assert len({row[:5] for row in rows}) == len(rows)

    def sum_by_category(figure, measure, deck="dashboard"):
        totals = Counter()
        for row in rows:
            if (row.deck, row.figure, row.measure) == (deck, figure, measure):
                totals[row.category] += row.value
        return totals

    tiers = get_expected_rows(awkward, "tier_value_profile").fetchall()
    assert sum_by_category("by_loyalty_card", "avg_clv") == {
        card: clv for card, _, clv, *_ in tiers
    }
    assert sum_by_category("headline", "members_enrolled") == {
        "total": sum(tier[1] for tier in tiers)
    }
    cohorts = get_expected_rows(awkward, "cohort_churn").fetchall()
    assert sum_by_category("by_enrollment_year", "churn_rate_pct") == {
        str(c[0]): c[3] for c in cohorts
    }
    monthly_columns = "strftime(month_start, '%Y-%m'), sum(total_flights)"
    trend = dict(
        select(awkward, monthly_columns, "year_over_year_flights", "GROUP BY ALL")
    )
    assert sum_by_category("monthly_flying", "flights") == trend
    assert sum_by_category("monthly_flying", "flights", "campaign_report") == trend
