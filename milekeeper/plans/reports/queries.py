"""Entry points for running the standard reports on the loaded tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milekeeper.plans.reports import standard
from milekeeper.plans.reports.suite import publish_reports
from milekeeper.plans.reports.totals import member_totals
from milekeeper.sources.scratch import scratch_folder
from milekeeper.sources.tables import read_loaded, read_table


def tier_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member lifetime value and salary statistics by card tier."""
    return standard.tier_value_profile(read_table(spark, data_dir, "loaded_members"))


def members_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member counts and average lifetime value by province and gender."""
    return standard.members_by_region(read_table(spark, data_dir, "loaded_members"))


def activity_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total flights and distance by card tier."""
    return standard.activity_by_tier(member_totals(*read_loaded(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total flights and distance by year and month."""
    return standard.monthly_trend(read_table(spark, data_dir, "loaded_activity"))


def redemption_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points earned and redeemed, redemption cost and redemption rate by education."""
    return standard.redemption_by_education(
        member_totals(*read_loaded(spark, data_dir))
    )


def cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate by enrollment year."""
    return standard.cohort_churn(read_table(spark, data_dir, "loaded_members"))


def active_vs_churned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flight activity of active and churned members."""
    return standard.active_vs_churned(member_totals(*read_loaded(spark, data_dir)))


def top_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten members by total distance."""
    return standard.top_members(member_totals(*read_loaded(spark, data_dir)))


def report_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all eight reports together and return them in long format."""
    members, activity = read_loaded(spark, data_dir)
    return publish_reports(
        members, activity, output or scratch_folder(spark, "reports")
    )
