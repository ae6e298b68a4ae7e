"""Per-member activity totals, used as the input to most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from milekeeper.functions.amounts import from_cents, to_cents
from milekeeper.schema import MEMBER

HAS_ACTIVITY = "months_recorded IS NOT NULL"

# Denominators for averages. Cleaned activity that has not been loaded yet may have null measures.
VALUE_COUNTS = {
    "flight_values": "total_flights",
    "distance_values": "distance",
    "point_values": "points_accumulated",
}


def member_status() -> Column:
    """Return `Churned` if a cancellation date is set, even a future one, and `Active` otherwise."""
    return expr("if(cancellation_date IS NULL, 'Active', 'Churned') AS member_status")


def member_totals(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join members to their activity totals, which are null for members without activity.

    Spark does not push aggregations below joins. Pre-aggregating shuffles one row per member
    instead of one per member-month, and totals that a report does not use are pruned from the scan.
    """
    flight_date = "if(total_flights > 0, activity_date, NULL)"
    totals = activity.groupBy(MEMBER).agg(
        expr("count(*) AS months_recorded"),
        expr(f"count({flight_date}) AS months_flown"),
        expr(f"min({flight_date}) AS first_flight_date"),
        expr(f"max({flight_date}) AS last_flight_date"),
        expr("sum(total_flights) AS total_flights"),
        expr("sum(distance) AS total_distance"),
        F.sum(to_cents("points_accumulated")).alias("points_earned"),
        expr("sum(points_redeemed) AS points_redeemed"),
        F.sum(to_cents("dollar_cost_points_redeemed")).alias("redemption_cost"),
        *[
            expr(f"count({measure}) AS {name}")
            for name, measure in VALUE_COUNTS.items()
        ],
    )
    amounts = {name: from_cents(name) for name in ("points_earned", "redemption_cost")}
    return members.join(totals, MEMBER, "left").withColumns(amounts)
