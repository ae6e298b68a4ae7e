"""Member lifecycle metrics: enrollment, retention and churn.

Members are pre-aggregated to monthly counts, so window functions run over months, not members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lead, sequence

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, percent, ratio
from milekeeper.functions.months import (
    month_number_to_date,
    month_number,
    calendar_months_between,
)
from milekeeper.operators.reshape import aggregate
from milekeeper.schema import MEMBER


def membership_events(members: DataFrame, *group_cols: str) -> DataFrame:
    """Count members `enrolled` and `cancelled` in each `month` (a `month_number`) that has events.

    `group_cols` may include member columns and `cohort`, the enrollment month.
    """
    month_cols = {
        "cohort": month_number("enrollment_date"),
        "end": month_number("cancellation_date"),
    }
    events = members.withColumns(month_cols).selectExpr(
        *group_cols, "stack(2, cohort, 1, 0, end, 0, 1) AS (month, joins, leaves)"
    )
    dated_events = events.filter("month IS NOT NULL")
    return aggregate(
        dated_events,
        [*group_cols, "month"],
        enrolled="sum(joins)",
        cancelled="sum(leaves)",
    )


def membership_growth(members: DataFrame) -> DataFrame:
    """Return monthly enrollments, cancellations, active members and churn on opening membership."""
    month_window = Window.orderBy("month")
    events = membership_events(members).withColumn(
        "active_at_end", F.sum(expr("enrolled - cancelled")).over(month_window)
    )
    monthly_totals = _forward_fill_months(
        events, month_window, until=col("month")
    ).select(
        month_number_to_date("shown").alias("month_start"),
        expr("if(shown = month, enrolled, 0) AS enrolled"),
        expr("if(shown = month, cancelled, 0) AS cancelled"),
        "active_at_end",
    )
    active_at_start = "greatest(active_at_end - enrolled + cancelled, 0)"
    return monthly_totals.withColumn(
        "churn_rate_pct", percent("cancelled", active_at_start, WIDE_DECIMAL_TYPE)
    )


def cohort_retention(members: DataFrame) -> DataFrame:
    """Return each monthly cohort's retention by age in months, through the latest event month."""
    events = aggregate(
        membership_events(members, "cohort"),
        ["cohort", "greatest(month, cohort) AS month"],
        enrolled="sum(enrolled)",
        cancelled="sum(cancelled)",
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    events = events.withColumn(
        "last_month", F.max("month").over(Window.partitionBy())
    ).withColumns(
        {
            "cohort_size": F.sum("enrolled").over(cohort_window),
            "retained": F.sum(expr("enrolled - cancelled")).over(cohort_window),
        }
    )
    return _forward_fill_months(events, cohort_window, until=col("last_month")).select(
        month_number_to_date("cohort").alias("cohort_month"),
        expr("shown - cohort AS age_months"),
        "cohort_size",
        "retained",
        percent("retained", "cohort_size").alias("retention_pct"),
    )


def pre_churn_activity(
    members: DataFrame, activity: DataFrame, lookback_months: int = 12
) -> DataFrame:
    """Return monthly flight and redemption metrics for the `lookback_months` up to cancellation."""
    pre_churn = (
        activity.join(members.filter("cancellation_date IS NOT NULL"), MEMBER)
        .withColumn(
            "months_before",
            calendar_months_between("activity_date", "cancellation_date"),
        )
        .filter(f"months_before BETWEEN 0 AND {lookback_months - 1}")
    )
    totals = aggregate(
        pre_churn,
        ["months_before"],
        row_count="count(*)",
        flights="sum(total_flights)",
        redeemed="sum(points_redeemed)",
        flying="count_if(total_flights > 0)",
    )
    return totals.select(
        "months_before",
        "row_count",
        ratio("flights", "row_count").alias("avg_flights"),
        ratio("redeemed", "row_count").alias("avg_points_redeemed"),
        percent("flying", "row_count").alias("flying_pct"),
    )


def _forward_fill_months(
    events: DataFrame, window: WindowSpec, until: Column
) -> DataFrame:
    """Forward-fill to one row per month (`shown`), extending the last row through `until`."""
    end_month = coalesce(lead("month").over(window) - 1, until)
    filled_month = explode(sequence("month", "through"))
    return events.withColumn("through", end_month).withColumn("shown", filled_month)
