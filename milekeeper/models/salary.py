"""Predict salary from a raw member record's attributes, as an alternative to median imputation.

Education, region and card have multiplicative effects on salary, so the model is log-linear.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from milekeeper.functions.amounts import null_if_negative
from milekeeper.models.learning import (
    FitResult,
    cross_fit,
    fit_huber,
    categorical_features,
)
from milekeeper.operators.joins import lookup_join
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.cleaning.members import parse_members
from milekeeper.schema import MEMBER, ROW_ID

_CATEGORICAL_COLUMNS = (
    "education",
    "loyalty_card",
    "country",
    "province",
    "marital_status",
    "enrollment_type",
)

# Errors beyond 2% are penalised linearly rather than quadratically, so the model tracks each
# group's median and outliers such as mistyped salaries have bounded influence.
_FIT_REGRESSOR = partial(fit_huber, threshold=0.02, steps=8)

_PREDICTION_EXPR = "expm1(if(prediction < 0, 0, prediction)) AS predicted_salary"


def fit_salary(raw_members: DataFrame) -> FitResult:
    """Fit the model and compute an out-of-fold `predicted_salary`, with folds split by member."""
    examples = _build_features(raw_members).selectExpr(
        "*",
        "log1p(known_salary) AS label",
        "round(log1p(known_salary) * 50) AS band",
        f"coalesce({MEMBER}, xxhash64({ROW_ID})) AS person",
    )
    scored, model = cross_fit(
        examples, "person", fit=_FIT_REGRESSOR, kept_apart=["band"]
    )
    scores = scored.selectExpr(ROW_ID, "known_salary", _PREDICTION_EXPR, "education")
    return FitResult(scores, _compute_error_metrics, model)


def score_salary(model: PipelineModel, raw_members: DataFrame) -> DataFrame:
    """Estimate the salaries of raw member records with a saved model."""
    return model.transform(_build_features(raw_members)).selectExpr(
        ROW_ID, _PREDICTION_EXPR
    )


def _build_features(raw_members: DataFrame) -> DataFrame:
    return parse_members(
        raw_members.select(ROW_ID, MEMBER, "salary", *_CATEGORICAL_COLUMNS)
    ).select(
        ROW_ID,
        MEMBER,
        null_if_negative("salary").alias("known_salary"),
        "education",
        categorical_features(*_CATEGORICAL_COLUMNS),
    )


def _compute_error_metrics(scores: DataFrame) -> DataFrame:
    """Compute median absolute error for held-out predictions and a median-by-education baseline."""
    labelled = scores.filter("known_salary IS NOT NULL").selectExpr(
        ROW_ID,
        "struct(education) AS peers",
        "double(known_salary) AS salary",
        "predicted_salary",
    )
    medians = aggregate(labelled, ["peers"], baseline="percentile_approx(salary, 0.5)")
    return aggregate(
        lookup_join(labelled, medians, "peers"),
        [],
        known_salaries="count(*)",
        held_out_error="percentile_approx(abs(salary - predicted_salary), 0.5)",
        baseline_error="percentile_approx(abs(salary - baseline), 0.5)",
    )
