"""Per-member activity over time.

The loaded activity has one row per member and date, so each member's window partition is bounded
by the number of dates, even for the pooled accounts that dominate the raw feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lead, least

from milekeeper.functions.amounts import from_cents, to_cents
from milekeeper.functions.months import month_number_to_date, month_number
from milekeeper.schema import ACTIVITY, MEMBER


def latest_month(activity: DataFrame) -> Column:
    """Return the `month_number` of the latest activity date as a scalar subquery."""
    return (
        activity.agg(F.max("activity_date").alias("day"))
        .select(month_number("day"))
        .scalar()
    )


def points_balance(activity: DataFrame) -> DataFrame:
    """Return each member's running points balance, flagging months in which it is negative."""
    running_window = (
        Window.partitionBy(MEMBER)
        .orderBy("activity_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    net_change = to_cents("points_accumulated") - expr("points_redeemed * 100L")
    return (
        activity.select(*ACTIVITY.key, net_change.alias("net"))
        .withColumn("running", F.sum("net").over(running_window))
        .select(
            *ACTIVITY.key,
            from_cents("net").alias("net_points"),
            from_cents("running").alias("balance"),
            expr("running < 0 AS overdrawn"),
        )
    )


def trailing_activity(activity: DataFrame) -> DataFrame:
    """Return the member's trailing 12-month totals for each row, including its calendar month."""
    window_12m = (
        Window.partitionBy(MEMBER).orderBy("month").rangeBetween(-11, Window.currentRow)
    )
    input_cols = {
        "month": month_number("activity_date"),
        "points": to_cents("points_accumulated"),
    }
    return (
        activity.withColumns(input_cols)
        .select(
            *ACTIVITY.key,
            count("*").over(window_12m).cast("int").alias("months_recorded"),
            F.sum("total_flights").over(window_12m).alias("flights_12m"),
            F.sum("distance").over(window_12m).alias("distance_12m"),
            F.sum("points").over(window_12m).alias("points_12m"),
        )
        .withColumn("points_12m", from_cents("points_12m"))
    )


def inactivity_spells(
    members: DataFrame, activity: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find periods of at least `min_months` months without flights after a month with flights.

    Each member is observed until the dataset's latest activity month or their cancellation,
    whichever is earlier. Periods are derived from the gaps between months with flights, so no rows
    are generated for inactive months.
    """
    observation_ends = members.select(
        MEMBER,
        least(month_number("cancellation_date"), latest_month(activity)).alias("until"),
    )
    next_flight_month = lead("month").over(Window.partitionBy(MEMBER).orderBy("month"))
    return (
        activity.filter("total_flights > 0")
        .select(MEMBER, month_number("activity_date").alias("month"))
        .join(observation_ends, MEMBER)
        .filter("month <= until")
        .withColumn("following", next_flight_month)
        .withColumn("idle_months", expr("coalesce(following - 1, until) - month"))
        .filter(col("idle_months") >= min_months)
        .select(
            MEMBER,
            month_number_to_date("month + 1").alias("first_month"),
            month_number_to_date("month + idle_months").alias("last_month"),
            "idle_months",
            isnotnull("following").alias("resumed"),
        )
    )
