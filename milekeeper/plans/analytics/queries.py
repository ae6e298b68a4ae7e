"""Entry points for analytics queries on the loaded tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milekeeper.plans.analytics import (
    campaigns,
    histories,
    liability,
    lifecycle,
    periods,
    segments,
)
from milekeeper.plans.analytics.presentation import presentation_figures
from milekeeper.plans.cleaning.calendar import clean_calendar
from milekeeper.schema import MEMBER
from milekeeper.sources.store import output_store, publish_table
from milekeeper.sources.tables import read_loaded, read_table, read_tables


def member_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one summary row per member as the base table for segmentation and dashboards."""
    summary = segments.member_summary(*read_loaded(spark, data_dir))
    return publish_table("member_summary", summary, output)


def membership_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly enrollments, cancellations, member count and churn rate."""
    return lifecycle.membership_growth(read_table(spark, data_dir, "loaded_members"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly enrollment cohort by cohort age."""
    return lifecycle.cohort_retention(read_table(spark, data_dir, "loaded_members"))


def pre_churn_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flight and redemption trends over the twelve months before cancellation."""
    return lifecycle.pre_churn_activity(*read_loaded(spark, data_dir))


def enrollment_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's campaign and regular enrollments by size, churn, CLV and flights."""
    return campaigns.enrollment_type_comparison(*read_loaded(spark, data_dir))


def campaign_enrollment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute members acquired, members retained and total enrollment lift per campaign."""
    return campaigns.campaign_enrollment_lift(
        read_table(spark, data_dir, "loaded_members")
    )


def campaign_matched_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute campaign members' flight lift over regular members matched on month and card."""
    return campaigns.campaign_matched_lift(*read_loaded(spark, data_dir))


def segment_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish totals for every combination of the dashboard's four filters."""
    cube = segments.segment_cube(*read_loaded(spark, data_dir))
    return publish_table("segment_cube", cube, output)


def clv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer lifetime value (CLV) and churn by CLV decile."""
    return segments.clv_deciles(read_table(spark, data_dir, "loaded_members"))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score members who have flown by recency, frequency and monetary value (RFM) quintile."""
    return segments.rfm_segments(*read_loaded(spark, data_dir))


def top_members_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top members by distance flown in each province and card tier."""
    return segments.top_members_per_segment(*read_loaded(spark, data_dir))


def stratified_member_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Publish a reproducible 10% sample of members along with all their activity.

    The sample is stratified by card and status.
    """
    members, activity = read_loaded(spark, data_dir)
    store = output_store(spark, output)
    sample = store.write("sample", segments.sample_members(members, seed=seed))
    store.write_all(
        loyalty=members.join(sample, MEMBER, "left_semi"),
        activity=activity.join(sample, MEMBER, "left_semi"),
    )
    store.publish()
    return sample


def presentation_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the chart data for the dashboard deck and the campaign report as CSV."""
    store = output_store(spark, output)
    store.write_csv("figures", presentation_figures(*read_loaded(spark, data_dir)))
    store.publish()
    return store.read("figures")


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by year, quarter and month of the cleaned calendar.

    Activity on dates missing from the calendar is grouped under a null period start.
    """
    activity, raw_calendar = read_tables(
        spark, data_dir, "loaded_activity", "raw_calendar"
    )
    return periods.calendar_rollup(activity, clean_calendar(raw_calendar))


def year_over_year_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's monthly flights with the same month of the prior year."""
    return periods.year_over_year_flights(*read_loaded(spark, data_dir))


def approx_active_flyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly HLL sketches and estimate flyers per card by month, quarter and year."""
    sketches = periods.monthly_flyer_sketches(*read_loaded(spark, data_dir))
    return periods.estimate_flyers(publish_table("monthly_flyers", sketches, output))


def points_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's running points balance and flag overdrawn months."""
    return histories.points_balance(read_table(spark, data_dir, "loaded_activity"))


def trailing_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's trailing-year flights, distance and points for tier reviews."""
    return histories.trailing_activity(read_table(spark, data_dir, "loaded_activity"))


def inactivity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more months without flights for members who had previously flown."""
    return histories.inactivity_spells(*read_loaded(spark, data_dir))


def points_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unredeemed points by month earned, and their value at each month end."""
    return liability.points_liability(read_table(spark, data_dir, "loaded_activity"))
