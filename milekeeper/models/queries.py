"""Queries that fit a model on a data directory and publish its scores, metrics and model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milekeeper.models.churn import fit_churn
from milekeeper.models.clusters import fit_clusters
from milekeeper.models.clv import fit_clv
from milekeeper.models.forecast import fit_forecast
from milekeeper.models.salary import fit_salary
from milekeeper.models.uplift import fit_uplift
from milekeeper.sources.tables import read_loaded, read_table, read_tables

CHURN_CUTOFF = date(2023, 1, 1)
FORECAST_CUTOFF = date(2023, 7, 1)


def member_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster members into five segments by flight frequency, distance and redemptions."""
    return fit_clusters(*read_loaded(spark, data_dir)).publish(output)


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CHURN_CUTOFF,
) -> DataFrame:
    """Return each member's churn risk for the year from the cutoff, with the actual outcome."""
    return fit_churn(*read_loaded(spark, data_dir), cutoff).publish(output)


def clv_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each member's stored lifetime value and a prediction from tenure, tier and flights."""
    return fit_clv(*read_loaded(spark, data_dir)).publish(output)


def salary_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each raw member record's salary, if valid, and a prediction from other attributes."""
    return (
        fit_salary(read_table(spark, data_dir, "raw_members"))
        .publish(output)
        .drop("education")
    )


def flight_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast six months of flights per province, alongside actual and prior-year values."""
    return fit_forecast(*read_loaded(spark, data_dir), cutoff).publish(output)


def campaign_uplift_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate campaign uplift in monthly flights by card, education and marital status."""
    return fit_uplift(*read_loaded(spark, data_dir)).publish(output)


def pilot_uplift_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate campaign uplift from the pilot, where treatment was randomised within each month."""
    pilot_tables = read_tables(spark, data_dir, "pilot_members", "pilot_activity")
    return fit_uplift(*pilot_tables, by_lot=True).publish(output)
