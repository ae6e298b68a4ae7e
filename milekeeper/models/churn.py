"""Predict the probability that a member cancels within a year.

Flight activity declines before members churn. The model is trained on a snapshot taken a year
before the cutoff, whose labels are known by the cutoff, and scores the members active at the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, var_pop

from milekeeper.functions.months import calendar_months_between
from milekeeper.models.learning import FitResult, fit_encoder, categorical_features
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.analytics.campaigns import is_regular
from milekeeper.schema import MEMBER
from milekeeper.sources.scratch import stage, stage_with_metrics, staging_folder

_NUMERIC_FEATURES = {
    "log_tenure": "log1p(tenure)",
    "log_months_recorded": "log1p(coalesce(months_recorded, 0))",
    "log_flights_3m": "log1p(greatest(flights_3m, 0))",
    "log_flights_6m": "log1p(greatest(flights_6m, 0))",
    "log_flights_12m": "log1p(greatest(flights_12m, 0))",
    "idle_years": "least(months_since_flight, tenure, 13) / 12",
    "has_redeemed": "double(coalesce(redeemed > 0, false))",
    "from_campaign": "double(NOT is_regular)",
}

# Feature limit of MLlib's Newton (IRLS) solver, which needs far fewer passes than L-BFGS.
_NEWTON_FEATURES = 4096


def fit_churn(members: DataFrame, activity: DataFrame, cutoff: date) -> FitResult:
    """Fit the churn model and score each member active at the cutoff.

    Scores hold the `churn_probability` and the actual `cancelled` outcome. To avoid leakage, the
    model uses neither data from the cutoff onwards nor `clv`, which is only known as of today.
    """
    train_df, (row_count,) = stage_with_metrics(
        _build_snapshot(members, activity, f"add_months(DATE '{cutoff}', -12)"),
        "count(*)",
    )
    test_df = _build_snapshot(members, activity, f"DATE '{cutoff}'")
    if row_count:
        encoder = fit_encoder(train_df, list(_NUMERIC_FEATURES))
        examples = encoder.transform(train_df).selectExpr(
            "features", "int(cancelled) AS label"
        )
        model = PipelineModel([*encoder.stages, _fit_logistic(stage(examples))])
        scored = model.transform(test_df)
    else:
        model = None
        scored = test_df.withColumn(
            "prediction", _historical_churn_rate(members, cutoff)
        )
    return FitResult(
        scored.select(MEMBER, "cancelled", _rounded_probability(scored)),
        _compute_test_metrics,
        model,
    )


def score_churn(
    model: PipelineModel, members: DataFrame, activity: DataFrame, as_of: date
) -> DataFrame:
    """Predict the churn probability of members active on `as_of`, using a saved model."""
    scored = model.transform(_build_snapshot(members, activity, f"DATE '{as_of}'"))
    return scored.select(MEMBER, _rounded_probability(scored))


def _fit_logistic(examples: DataFrame, penalty: float = 0.001) -> Model:
    if examples.first().features.size <= _NEWTON_FEATURES:
        glm = GeneralizedLinearRegression(family="binomial", regParam=penalty, tol=1e-8)
        return glm.fit(examples)
    # Scale the penalty by the label variance to match the Newton solver's regularisation.
    penalty *= examples.agg(var_pop("label")).first()[0]
    # Save and reload to drop the training summary, whose session cannot be serialised to tasks.
    model_path = staging_folder(examples.sparkSession)
    LogisticRegression(regParam=penalty, standardization=False).fit(examples).save(
        model_path
    )
    return LogisticRegressionModel.load(model_path)


def _rounded_probability(scored: DataFrame) -> Column:
    """Return the churn probability, rounded to remove floating-point noise from summation order."""
    value = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else "prediction"
    )
    return F.round(value, 8).alias("churn_probability")


def _build_snapshot(members: DataFrame, activity: DataFrame, day: str) -> DataFrame:
    """Build prior-year features and next-year churn labels for the members active on `day`."""
    prior_year = activity.filter(
        f"activity_date >= add_months({day}, -12) AND activity_date < {day}"
    ).withColumn("age", calendar_months_between("activity_date", day))
    activity_features = aggregate(
        prior_year,
        [MEMBER],
        months_recorded="count(*)",
        flights_3m="sum(if(age <= 3, total_flights, 0))",
        flights_6m="sum(if(age <= 6, total_flights, 0))",
        flights_12m="sum(total_flights)",
        months_since_flight="min(if(total_flights > 0, age, NULL))",
        redeemed="sum(points_redeemed)",
    )
    return (
        members.filter(
            f"enrollment_date < {day} AND coalesce(cancellation_date >= {day}, true)"
        )
        .join(activity_features, MEMBER, "left")
        .withColumns(
            {
                "tenure": calendar_months_between("enrollment_date", day),
                "is_regular": is_regular(),
            }
        )
        .select(
            MEMBER,
            F.expr(
                f"coalesce(cancellation_date < add_months({day}, 12), false) AS cancelled"
            ),
            categorical_features("loyalty_card"),
            *[F.expr(f"{expr} AS {name}") for name, expr in _NUMERIC_FEATURES.items()],
        )
    )


def _historical_churn_rate(members: DataFrame, cutoff: date) -> Column:
    """Return the churn rate up to the cutoff, the fallback for a programme under a year old."""
    churned = f"double(coalesce(cancellation_date < DATE '{cutoff}', false))"
    return (
        members.filter(col("enrollment_date") < cutoff)
        .selectExpr(f"avg({churned})")
        .scalar()
    )


def _compute_test_metrics(scores: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC, using at most 10,001 probability bins."""
    bins = aggregate(
        scores,
        ["round(churn_probability, 4) AS step"],
        lost="count_if(cancelled)",
        stayed="count_if(NOT cancelled)",
        expected="sum(churn_probability)",
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("step")) - col("stayed") / 2
    return aggregate(
        bins.withColumn("outranked", negatives_below),
        [],
        members="coalesce(sum(lost + stayed), 0)",
        cancelled_share="sum(lost) / sum(lost + stayed)",
        mean_probability="sum(expected) / sum(lost + stayed)",
        roc_auc="try_divide(sum(lost * outranked), double(sum(lost)) * sum(stayed))",
    )
