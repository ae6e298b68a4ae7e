"""The eight standard reports.

Each takes members, activity or `member_totals` as input. Grouping is case- and accent-insensitive,
and each group is labelled with the spelling that sorts first. Sort ties are broken by label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, percent, ratio
from milekeeper.operators.labels import merge_spellings
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.reports.totals import HAS_ACTIVITY, member_status
from milekeeper.schema import MEMBER


def tier_value_profile(members: DataFrame) -> DataFrame:
    """Return lifetime value (CLV) and salary statistics by card tier, highest average CLV first."""
    stats_by_spelling = aggregate(
        members,
        ["loyalty_card"],
        total_members="count(*)",
        clv="sum(clv)",
        clv_values="count(clv)",
        salary="sum(salary)",
        salary_values="count(salary)",
        min_salary="min(salary)",
        max_salary="max(salary)",
    )
    stats_by_tier = merge_spellings(
        stats_by_spelling, ["loyalty_card"], ["min_salary"], ["max_salary"]
    )
    return stats_by_tier.select(
        "loyalty_card",
        "total_members",
        ratio("clv", "clv_values").alias("avg_clv"),
        ratio("salary", "salary_values").alias("avg_salary"),
        "min_salary",
        "max_salary",
    ).orderBy(desc("avg_clv"), "loyalty_card")


def members_by_region(members: DataFrame) -> DataFrame:
    """Return member counts and average CLV by province and gender, largest group first."""
    group_cols = ["province", "gender"]
    stats_by_spelling = aggregate(
        members,
        group_cols,
        member_count="count(*)",
        clv="sum(clv)",
        clv_values="count(clv)",
    )
    return (
        merge_spellings(stats_by_spelling, group_cols)
        .select(
            *group_cols, "member_count", ratio("clv", "clv_values").alias("avg_clv")
        )
        .orderBy(desc("member_count"), *group_cols)
    )


def activity_by_tier(totals: DataFrame) -> DataFrame:
    """Return total flights and distance by card tier, in descending order of distance.

    `total_distance_miles` is in kilometres like all distances; report consumers rely on that name.
    """
    stats_by_spelling = aggregate(
        totals.filter(HAS_ACTIVITY),
        ["loyalty_card"],
        aggregate_flights="sum(total_flights)",
        total_distance_miles="sum(total_distance)",
        periods="sum(distance_values)",
    )
    return (
        merge_spellings(stats_by_spelling, ["loyalty_card"])
        .withColumn("avg_distance_per_period", ratio("total_distance_miles", "periods"))
        .drop("periods")
        .orderBy(desc("total_distance_miles"), "loyalty_card")
    )


def monthly_trend(activity: DataFrame) -> DataFrame:
    """Return total flights and distance for each month with activity, in chronological order."""
    return aggregate(
        activity,
        [
            "year(activity_date) AS activity_year",
            "month(activity_date) AS activity_month",
        ],
        total_flights_booked="sum(total_flights)",
        total_flight_distance="sum(distance)",
    ).orderBy("activity_year", "activity_month")


def redemption_by_education(totals: DataFrame) -> DataFrame:
    """Return points earned and redeemed by education, in descending order of points earned.

    `total_redemption_cost_usd` is in the programme's own dollars, with no currency conversion. The
    redemption rate is null when no points were earned, and may exceed 100.
    """
    stats_by_spelling = aggregate(
        totals.filter(HAS_ACTIVITY),
        ["education"],
        earned="sum(points_earned)",
        redeemed="sum(points_redeemed)",
        cost="sum(redemption_cost)",
    )
    return (
        merge_spellings(stats_by_spelling, ["education"])
        .select(
            "education",
            col("earned").cast(WIDE_DECIMAL_TYPE).alias("total_points_earned"),
            col("redeemed").alias("total_points_redeemed"),
            col("cost").cast(WIDE_DECIMAL_TYPE).alias("total_redemption_cost_usd"),
            percent("redeemed", "earned", WIDE_DECIMAL_TYPE).alias(
                "redemption_rate_pct"
            ),
        )
        .orderBy(desc("total_points_earned"), "education")
    )


def cohort_churn(members: DataFrame) -> DataFrame:
    """Return the churn rate of each enrollment-year cohort, in chronological order."""
    cohorts = aggregate(
        members,
        ["year(enrollment_date) AS enrollment_cohort_year"],
        total_enrolled="count(*)",
        total_cancelled="count(cancellation_date)",
    )
    churn_rate = percent("total_cancelled", "total_enrolled")
    return cohorts.withColumn("churn_rate_pct", churn_rate).orderBy(
        "enrollment_cohort_year"
    )


def active_vs_churned(totals: DataFrame) -> DataFrame:
    """Return average monthly flights and points earned for active and churned members.

    Averages are per activity row, so members without activity affect only the member count.
    """
    stats_by_status = aggregate(
        totals.select("*", member_status()),
        ["member_status"],
        member_count="count(*)",
        flights="sum(total_flights)",
        flight_values="sum(flight_values)",
        points="sum(points_earned)",
        point_values="sum(point_values)",
    )
    return stats_by_status.select(
        "member_status",
        "member_count",
        ratio("flights", "flight_values").alias("avg_monthly_flights"),
        ratio("points", "point_values").alias("avg_points_earned"),
    )


def top_members(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` members by total distance, breaking ties by lowest member key."""
    detail_cols = ["city", "province", "loyalty_card", "clv"]
    return (
        totals.filter(HAS_ACTIVITY)
        .select(MEMBER, *detail_cols, "total_flights", "total_distance")
        .orderBy(desc("total_distance"), MEMBER)
        .limit(count)
    )
