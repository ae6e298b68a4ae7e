"""Predict customer lifetime value (CLV) from tenure, tier and flight activity.

CLV accrues with distance flown over the whole membership, but the activity table covers only recent
history, so the features extrapolate the observed rate to the full tenure. Amounts are square-root
transformed to stabilise their variance and keep the largest accounts from dominating.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, percentile_approx

from milekeeper.functions.months import month_number
from milekeeper.models.learning import FitResult, cross_fit, categorical_features
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.analytics.histories import latest_month
from milekeeper.plans.reports.totals import member_totals
from milekeeper.schema import MEMBER

_NUMERIC_FEATURES = {
    "root_tenure": "tenure",
    "root_unrecorded_months": "tenure - coalesce(months_recorded, 0)",
    "root_unrecorded_share": "tenure / (coalesce(months_recorded, 0) + 1) - 1",
    "root_flights": "total_flights",
    "root_distance": "total_distance",
    "root_lifetime_flights": "total_flights / months_recorded * tenure",
    "root_lifetime_distance": "total_distance / months_recorded * tenure",
    "root_lifetime_points": "double(points_earned) / months_recorded * tenure",
    "has_cancelled": "int(cancellation_date IS NOT NULL)",
}
_PREDICTION_EXPR = "pow(greatest(prediction, 0), 2) AS predicted_clv"


def fit_clv(members: DataFrame, activity: DataFrame) -> FitResult:
    """Fit the CLV model and compute an out-of-fold `predicted_clv` for each member."""
    examples = _build_features(members, activity).withColumn(
        "label", F.expr("sqrt(greatest(clv, 0))")
    )
    scored, model = cross_fit(examples, MEMBER, list(_NUMERIC_FEATURES))
    return FitResult(
        scored.selectExpr(MEMBER, "clv", _PREDICTION_EXPR),
        _compute_error_metrics,
        model,
    )


def score_clv(
    model: PipelineModel, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Predict each member's CLV using a saved model."""
    return model.transform(_build_features(members, activity)).selectExpr(
        MEMBER, _PREDICTION_EXPR
    )


def _build_features(members: DataFrame, activity: DataFrame) -> DataFrame:
    last_month = coalesce(month_number("cancellation_date"), latest_month(activity))
    sqrt_cols = [
        F.expr(f"sqrt(greatest({expr}, 0)) AS {name}")
        for name, expr in _NUMERIC_FEATURES.items()
    ]
    return (
        member_totals(members, activity)
        .withColumn("tenure", last_month - month_number("enrollment_date") + 1)
        .select(
            MEMBER,
            "clv",
            categorical_features("loyalty_card", "enrollment_type"),
            *sqrt_cols,
        )
    )


def _compute_error_metrics(scores: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the held-out predictions and of a median baseline."""
    median = scores.agg(percentile_approx(col("clv").cast("double"), 0.5)).scalar()
    return aggregate(
        scores.withColumn("baseline", median),
        [],
        members="count(*)",
        held_out_error="avg(abs(clv - predicted_clv))",
        baseline_error="avg(abs(clv - baseline))",
    )
