"""Comparisons between campaign enrollments and regular enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, percent, ratio
from milekeeper.functions.labels import normalise_label
from milekeeper.functions.months import month_number
from milekeeper.operators.labels import aggregate_by_standard_label
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.reports.totals import member_totals

REGULAR = "Regular"


def is_regular(regular_label: str = REGULAR) -> Column:
    """Return a predicate matching non-campaign enrollments, ignoring case and accents."""
    return normalise_label("enrollment_type") == regular_label


def enrollment_type_comparison(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return member count, churn rate, average CLV and flights by enrollment type and year."""
    spelling_totals = aggregate(
        member_totals(members, activity),
        ["enrollment_type", "year(enrollment_date) AS enrollment_year"],
        member_count="count(*)",
        cancelled="count(cancellation_date)",
        clv="sum(clv)",
        total_flights="coalesce(sum(total_flights), 0)",
        months="sum(months_recorded)",
    )
    return aggregate_by_standard_label(
        spelling_totals, members, ["enrollment_type"], ["enrollment_year"]
    ).select(
        "enrollment_type",
        "enrollment_year",
        "member_count",
        percent("cancelled", "member_count").alias("churn_rate_pct"),
        ratio("clv", "member_count").alias("avg_clv"),
        "total_flights",
        ratio("total_flights", "months").alias("avg_monthly_flights"),
    )


def campaign_enrollment_lift(
    members: DataFrame, regular_label: str = REGULAR
) -> DataFrame:
    """Return each campaign's gross and net enrollments and year-over-year enrollment growth.

    Growth compares all enrollments in the campaign's active months with the same months a year
    earlier, so a campaign that only displaces regular enrollments shows no growth.
    """
    spelling_totals = aggregate(
        members.withColumn("month", month_number("enrollment_date")),
        ["enrollment_type", "month"],
        enrolled="count(*)",
        cancelled="count(cancellation_date)",
    )
    monthly_totals = aggregate_by_standard_label(
        spelling_totals, members, ["enrollment_type"], ["month"]
    )
    window_sum_prefix = (
        "sum(enrolled) OVER (PARTITION BY month % 12 ORDER BY month RANGE BETWEEN"
    )
    year_over_year = monthly_totals.selectExpr(
        "*",
        f"{window_sum_prefix} CURRENT ROW AND CURRENT ROW) AS this_year",
        f"{window_sum_prefix} 12 PRECEDING AND 12 PRECEDING) AS last_year",
    )
    campaigns = aggregate(
        year_over_year.filter(~is_regular(regular_label)),
        ["enrollment_type"],
        campaign_months="count(*)",
        gross_enrollments="sum(enrolled)",
        net_enrollments="sum(enrolled - cancelled)",
        all_enrollments="sum(this_year)",
        prior_year_enrollments="coalesce(sum(last_year), 0)",
    )
    growth = percent(
        "all_enrollments - prior_year_enrollments",
        "prior_year_enrollments",
        WIDE_DECIMAL_TYPE,
    )
    return campaigns.withColumn("growth_pct", growth)


def campaign_matched_lift(
    members: DataFrame, activity: DataFrame, regular_label: str = REGULAR
) -> DataFrame:
    """Return each campaign's lift in average flights over a matched control group.

    Controls are regular members with the same enrollment month and loyalty card. All members of a
    stratum share the same controls, so stratum totals are enough and no pairwise join is needed.
    """
    strata_cols = ["loyalty_card", "joined"]
    spelling_totals = aggregate(
        member_totals(members, activity),
        [
            "enrollment_type",
            "loyalty_card",
            "trunc(enrollment_date, 'month') AS joined",
        ],
        members="count(*)",
        flights="coalesce(sum(total_flights), 0)",
    )
    stratum_totals = aggregate_by_standard_label(
        spelling_totals, members, ["enrollment_type", "loyalty_card"], ["joined"]
    )
    stratum_window = f"OVER (PARTITION BY {', '.join(strata_cols)})"
    control_mean = (
        f"sum(if(is_control, flights, NULL)) {stratum_window}"
        f" / sum(if(is_control, members, NULL)) {stratum_window}"
    )
    campaigns = (
        stratum_totals.withColumn("is_control", is_regular(regular_label))
        .withColumn("control_mean", expr(control_mean))
        .filter("NOT is_control")
    )
    matched_filter = "FILTER (WHERE control_mean IS NOT NULL)"
    return aggregate(
        campaigns,
        ["enrollment_type"],
        member_count="sum(members)",
        matched_members=f"coalesce(sum(members) {matched_filter}, 0)",
        avg_flights=f"sum(flights) {matched_filter} / sum(members) {matched_filter}",
        avg_control_flights=f"sum(control_mean * members) / sum(members) {matched_filter}",
    ).withColumn("lift", try_divide("avg_flights", "avg_control_flights"))
