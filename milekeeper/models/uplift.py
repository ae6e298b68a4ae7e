"""Estimate the uplift in flights from an enrollment campaign for each member segment.

A baseline model trained on regular (control) members predicts flights without a campaign from
segment, enrollment month and cancellation status. A second model trained on campaign (treated)
members predicts the residual over that baseline. Both use Huber loss, so pooled accounts contribute
without dominating. Unless treatment was randomised, the estimate is causal only to the extent that
those attributes explain selection into a campaign.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from milekeeper.functions.months import truncate_to_month
from milekeeper.models.learning import (
    FitFunction,
    FitResult,
    cross_fit,
    fit_encoder,
    fit_huber,
    aggregate_examples,
    categorical_features,
)
from milekeeper.operators.joins import lookup_join
from milekeeper.operators.labels import standardize_labels
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.analytics.campaigns import is_regular
from milekeeper.plans.reports.totals import HAS_ACTIVITY, member_status, member_totals
from milekeeper.schema import MEMBER
from milekeeper.sources.scratch import stage, stage_with_metrics

SEGMENT_COLUMNS = ("loyalty_card", "education", "marital_status")

# Huber loss threshold, in interquartile ranges of monthly flights.
_HUBER_RANGES = 2
_HUBER_STEPS = 4

# Shrink differences between segments as if this many extra members had shown no difference.
_PRIOR_MEMBER_COUNT = 20

# Recommend a segment only if its uplift exceeds this many standard errors. The threshold is high
# to allow for multiple comparisons across dozens of segments.
_SIGNIFICANCE_Z_SCORE = 3


def fit_uplift(
    members: DataFrame, activity: DataFrame, by_lot: bool = False
) -> FitResult:
    """Estimate baseline monthly flights and campaign uplift for each member segment.

    `predicted_uplift` averages held-out predictions over all members of the segment, which is
    `recommended` if that is well above its `standard_error`. `observed_uplift` is the simple mean
    residual of its treated members. Treated members are used only if their enrollment cohort has
    control members, since uplift cannot otherwise be separated from the cohort effect.

    Set `by_lot` if treatment was randomised. Cancellation may then be a treatment effect, so it is
    not controlled for.
    """
    examples = (
        member_totals(members, activity)
        .filter(HAS_ACTIVITY)
        .select(
            MEMBER,
            *SEGMENT_COLUMNS,
            truncate_to_month("enrollment_date").cast("string").alias("cohort"),
            member_status(),
            is_regular().alias("is_control"),
            expr("total_flights / months_recorded AS label"),
        )
    )
    examples, (control_count, treated_count, quartiles) = stage_with_metrics(
        examples,
        "count_if(is_control)",
        "count_if(NOT is_control)",
        "coalesce(percentile_approx(label, array(0.25, 0.75)), array(0D, 0D))",
    )
    threshold = max(round(_HUBER_RANGES * (quartiles[1] - quartiles[0])), 1)
    fit = partial(fit_huber, threshold=threshold, steps=_HUBER_STEPS)
    label_bin = F.round(col("label") / threshold, 1)

    covariates = categorical_features(
        *SEGMENT_COLUMNS, "cohort", *([] if by_lot else ["member_status"])
    )
    examples = examples.select("*", covariates, label_bin.alias("band"))
    residuals = _with_baselines(examples, fit if control_count else None).select(
        MEMBER,
        *SEGMENT_COLUMNS,
        categorical_features(*SEGMENT_COLUMNS),
        "is_control",
        "peers",
        "baseline",
        expr("if(peers = 0, NULL, label - baseline) AS excess"),
        expr("if(is_control OR peers = 0, NULL, label - baseline) AS label"),
    )
    fit_with_shrinkage = partial(
        fit, penalty=_PRIOR_MEMBER_COUNT / max(treated_count, 1)
    )
    scored, model = cross_fit(
        residuals.withColumn("band", label_bin),
        MEMBER,
        (),
        fit_with_shrinkage,
        ["band"],
    )
    segments = stage(_aggregate_by_segment(scored, threshold))
    scores = standardize_labels(segments.drop("traits"), members, *SEGMENT_COLUMNS)
    return FitResult(scores, lambda _: _targeting_gain(scored, segments), model)


def score_uplift(model: PipelineModel, members: DataFrame) -> DataFrame:
    """Predict each member's campaign uplift in monthly flights with a saved model."""
    scored = model.transform(
        members.select(MEMBER, categorical_features(*SEGMENT_COLUMNS))
    )
    return scored.selectExpr(MEMBER, "prediction AS predicted_uplift")


def _with_baselines(members: DataFrame, fit: FitFunction | None) -> DataFrame:
    """Add each member's predicted `baseline` and their cohort's control count (`peers`)."""
    cohorts = aggregate(members, ["cohort"], peers="count_if(is_control)")
    members = lookup_join(members, cohorts, "cohort")
    if not fit:
        return members.withColumn("baseline", lit(None).cast("double"))
    with_control_labels = members.withColumn(
        "label", expr("if(is_control, label, NULL)")
    )
    examples = aggregate_examples(with_control_labels, ["traits", "band"], MEMBER)
    examples = stage(fit_encoder(examples).transform(examples))
    predictions = fit(examples.filter("weight > 0")).transform(examples)
    return lookup_join(
        members,
        aggregate(predictions, ["traits"], baseline="min(prediction)"),
        "traits",
    )


def _aggregate_by_segment(scored: DataFrame, threshold: float) -> DataFrame:
    """Aggregate uplift by segment, with a Huber standard error including baseline uncertainty."""
    abs_error = "abs(excess - if(is_control, 0, prediction))"
    influence = f"if({abs_error} > {threshold}, {threshold}, {abs_error})"
    segments = aggregate(
        scored,
        ["traits"],
        **{name: f"min({name})" for name in SEGMENT_COLUMNS},
        member_count="count(*)",
        campaign_members="count_if(NOT is_control)",
        baseline_monthly_flights="round(avg(baseline), 6)",
        predicted_uplift="round(avg(prediction), 6)",
        observed_uplift="round(avg(label), 6)",
        standard_error=f"""round(
            try_divide(sqrt(avg(pow({influence}, 2))), avg(double({abs_error} <= {threshold})))
            * sqrt(try_divide(1, count(label)) + try_divide(1, count_if(is_control))
                   + avg(if(label IS NULL, NULL, 1 / peers))), 6)""",
    )
    return segments.withColumn("recommended", _is_significant("predicted_uplift"))


def _targeting_gain(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare the uplift of treated members by whether the held-out model would target them."""
    treated = scored.filter("label IS NOT NULL AND prediction IS NOT NULL")
    treated = lookup_join(
        treated, segments.select("traits", "standard_error"), "traits"
    )
    return aggregate(
        treated.withColumn("targeted", _is_significant("prediction")),
        ["targeted"],
        campaign_members="count(*)",
        predicted_uplift="avg(prediction)",
        observed_uplift="avg(label)",
    )


def _is_significant(uplift_col: str) -> Column:
    return expr(
        f"coalesce({uplift_col} > {_SIGNIFICANCE_Z_SCORE} * standard_error, false)"
    )
