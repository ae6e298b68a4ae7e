"""Anomaly detection for loaded activity that passes schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from milekeeper.functions.months import truncate_to_month, calendar_months_between
from milekeeper.operators.joins import lookup_join
from milekeeper.operators.ranks import histogram, values_at_ranks
from milekeeper.schema import ACTIVITY, MEMBER

_QUARTILES = {"q1": "(n + 3) div 4", "q3": "(3 * n + 3) div 4"}


def activity_outside_membership(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return activity before enrollment or after cancellation, with the gap in calendar months."""
    return (
        activity.join(members, MEMBER)
        .withColumns(
            {
                "early": calendar_months_between("activity_date", "enrollment_date"),
                "late": calendar_months_between("cancellation_date", "activity_date"),
            }
        )
        .filter("early > 0 OR late > 0")
        .selectExpr(
            *ACTIVITY.key,
            "if(early > 0, 'before_enrollment', 'after_cancellation') AS problem",
            "if(early > 0, early, late) AS months_outside",
            "total_flights",
            "points_redeemed",
        )
    )


def activity_outliers(activity: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows whose distance exceeds Q3 + `iqr_multiplier` * IQR for their month.

    Quartiles are exact and computed only from rows with a positive distance.
    """
    distances = activity.filter("distance > 0").select(
        *ACTIVITY.key, "distance", truncate_to_month("activity_date").alias("month")
    )
    weights, boundaries = histogram(distances, ["month"], "distance")
    upper_fences = values_at_ranks(
        weights, "month", "distance", _QUARTILES, boundaries
    ).select("month", expr(f"q3 + {iqr_multiplier} * bigint(q3 - q1) AS upper_fence"))
    return (
        lookup_join(distances, upper_fences, "month", "inner")
        .filter("distance > upper_fence")
        .drop("month")
    )
