"""Behavioural segmentation using k-means on flight frequency, distance and points redeemed."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milekeeper.models.learning import FitResult
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.reports.totals import HAS_ACTIVITY, member_totals
from milekeeper.schema import MEMBER
from milekeeper.sources.scratch import stage_with_metrics

_BEHAVIOUR_FEATURES = {
    "log_flights": "total_flights",
    "log_distance": "total_distance",
    "log_redeemed": "points_redeemed",
}
_MAX_STARTS = 10


def fit_clusters(
    members: DataFrame, activity: DataFrame, num_segments: int = 5
) -> FitResult:
    """Fit k-means on log-transformed monthly means and give each member with activity a `segment`.

    The three features are standardised to unit variance so that none dominates through its scale.
    """
    features, (row_count,) = stage_with_metrics(
        _build_features(members, activity), "count(*)"
    )
    if not row_count:
        return FitResult(features.withColumn("segment", lit(0)), _profile_segments)

    assembler = VectorAssembler(
        inputCols=list(_BEHAVIOUR_FEATURES), outputCol="measures"
    )
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scaling = Pipeline(stages=[assembler, scaler]).fit(features)
    model = PipelineModel(
        [*scaling.stages, _fit_centres(scaling.transform(features), num_segments)]
    )
    return FitResult(
        model.transform(features).drop("measures", "features"), _profile_segments, model
    )


def assign_segments(
    model: PipelineModel, members: DataFrame, activity: DataFrame
) -> DataFrame:
    """Assign members to segments using a saved model."""
    return model.transform(_build_features(members, activity)).select(MEMBER, "segment")


def _build_features(members: DataFrame, activity: DataFrame) -> DataFrame:
    log_exprs = [
        f"log1p(greatest({total_col} / months_recorded, 0)) AS {name}"
        for name, total_col in _BEHAVIOUR_FEATURES.items()
    ]
    return (
        member_totals(members, activity)
        .filter(HAS_ACTIVITY)
        .selectExpr(MEMBER, *log_exprs)
    )


def _fit_centres(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more init steps if a cluster is avoidably empty."""
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=num_segments,
            predictionCol="segment",
            seed=attempt,
            initSteps=2 + attempt * num_segments,
            tol=0.005,
            maxIter=100,
            # The default solver fails when there are fewer distinct points than segments.
            solver="row",
        ).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == points.select(*_BEHAVIOUR_FEATURES).distinct().count()
        ):
            break
    return model


def _profile_segments(scores: DataFrame) -> DataFrame:
    """Return the member count and typical monthly behaviour of each segment."""
    agg_exprs = {
        name.replace("log_", "typical_"): f"expm1(avg({name}))"
        for name in _BEHAVIOUR_FEATURES
    }
    return aggregate(scores, ["segment"], members="count(*)", **agg_exprs)
