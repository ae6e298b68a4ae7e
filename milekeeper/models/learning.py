"""Shared model utilities: feature encoding, out-of-fold prediction and publishing results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, expr, lit, pmod, struct, xxhash64

from milekeeper.functions.labels import to_unaccented_lowercase
from milekeeper.operators.joins import lookup_join
from milekeeper.operators.reshape import aggregate
from milekeeper.operators.sizes import repartition_small_scan
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage, stage_with_metrics
from milekeeper.sources.store import output_store

NUM_FOLDS = 3

# Leave the vocabulary uncapped so that even rare categories get a coefficient.
_MAX_VOCAB_SIZE = 2**31 - 1

FitFunction = Callable[[DataFrame], LinearRegressionModel]


@dataclass(frozen=True)
class FitResult:
    """A model's `scores`, its `evaluate` function and the `model` (None without training data)."""

    scores: DataFrame
    evaluate: Callable[[DataFrame], DataFrame]
    model: PipelineModel | None = None

    def publish(self, output_dir: str | None) -> DataFrame:
        """Publish `scores`, `metrics` and `model` together, and return the scores."""
        store = output_store(self.scores.sparkSession, output_dir)
        store.detach("model")
        jobs = [
            lambda: store.write(
                "metrics", self.evaluate(store.write("scores", self.scores))
            )
        ]
        if self.model:
            jobs.append(partial(store.write_model, "model", self.model))
        run_concurrently(store.spark, *jobs)
        store.publish()
        return store.read("scores")


def categorical_features(*columns: str) -> Column:
    """Build the `traits` array for `fit_encoder`, with tokens such as `gender=female`."""
    tokens = [
        concat_ws("=", lit(name), to_unaccented_lowercase(name)) for name in columns
    ]
    return array(*tokens).alias("traits")


def fit_encoder(df: DataFrame, numeric_cols: Sequence[str] = ()) -> PipelineModel:
    """Fit an encoder of `traits` and `numeric_cols` to `features`. It ignores unseen categories."""
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="indicators", vocabSize=_MAX_VOCAB_SIZE
    )
    assembler = VectorAssembler(
        inputCols=["indicators", *numeric_cols], outputCol="features"
    )
    return Pipeline(stages=[vectorizer, assembler]).fit(df)


def fit_ridge(examples: DataFrame, penalty: float = 0.001) -> LinearRegressionModel:
    """Fit a ridge regression of `label` on `features`, weighted by `weight`.

    MLlib solves the normal equations in one pass, or iterates if there are too many features.
    """
    return LinearRegression(regParam=penalty, weightCol="weight").fit(examples)


def fit_huber(
    examples: DataFrame, threshold: float, steps: int, penalty: float = 0.001
) -> LinearRegressionModel:
    """Fit a ridge regression with Huber loss, using iteratively reweighted least squares.

    Residuals beyond `threshold` are penalised linearly.
    """
    model = fit_ridge(examples, penalty)
    weight = expr(
        f"weight * {threshold} / greatest(abs(label - prediction), {threshold})"
    )
    for _ in range(steps):
        reweighted = model.transform(examples).select(
            "features", "label", weight.alias("weight")
        )
        model = fit_ridge(reweighted, penalty)
    return model


def aggregate_examples(df: DataFrame, keys: Sequence[str], group_col: str) -> DataFrame:
    """Aggregate rows into one weighted training example per key, with their mean label.

    The weight is the approximate distinct count of `group_col` over labelled rows, so duplicates
    within a group do not inflate it.
    """
    weight = f"approx_count_distinct({group_col}) FILTER (WHERE label IS NOT NULL)"
    return stage(aggregate(df, keys, label="avg(label)", weight=weight))


def cross_fit(
    df: DataFrame,
    group_col: str,
    numeric_cols: Sequence[str] = (),
    fit: FitFunction = fit_ridge,
    kept_apart: Sequence[str] = (),
) -> tuple[DataFrame, PipelineModel | None]:
    """Add an out-of-fold `prediction` of `label`, using group k-fold on `group_col`.

    Groups are assigned to folds by hash, and each fold is scored by a model trained on the others.
    Unlabelled rows are scored too. The prediction is null only if no other group has a label.
    Without `numeric_cols`, rows with the same `traits` are combined by `aggregate_examples`, with
    `kept_apart` as extra grouping columns for `fit`. Also returns a model trained on all labelled
    rows, for scoring new data.
    """
    df, label_counts = stage_with_metrics(
        df.withColumn("fold", pmod(xxhash64(group_col), lit(NUM_FOLDS))),
        *[
            f"count_if(label IS NOT NULL AND fold = {fold})"
            for fold in range(NUM_FOLDS)
        ],
    )
    if not sum(label_counts):
        return df.withColumn("prediction", lit(None).cast("double")), None

    folds = [
        fold for fold in range(NUM_FOLDS) if label_counts[fold] < sum(label_counts)
    ]
    if numeric_cols:
        scored, model = _predict_out_of_fold(
            df.withColumn("weight", lit(1.0)), numeric_cols, folds, fit
        )
    else:
        examples = aggregate_examples(df, ["fold", "traits", *kept_apart], group_col)
        examples, model = _predict_out_of_fold(examples, (), folds, fit)
        join_key = struct("fold", "traits").alias("kind")
        scored = lookup_join(
            df.select("*", join_key),
            examples.select(join_key, "prediction").distinct(),
            "kind",
        )
    if len(folds) < NUM_FOLDS:
        scored = _fill_with_out_of_group_mean(scored, group_col)
    return scored.selectExpr(*df.columns, "prediction"), model


def _predict_out_of_fold(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    folds: Sequence[int],
    fit: FitFunction,
) -> tuple[DataFrame, PipelineModel]:
    encoder = fit_encoder(examples, numeric_cols)
    scored = stage(encoder.transform(repartition_small_scan(examples)))
    labelled = scored.filter("label IS NOT NULL")
    training_sets = [labelled, *[labelled.filter(f"fold <> {fold}") for fold in folds]]
    final_model, *fold_models = run_concurrently(
        scored.sparkSession, *[partial(fit, df) for df in training_sets]
    )

    prediction_exprs = ["double(NULL)"]
    for fold, model in zip(folds, fold_models):
        scored = model.setPredictionCol(f"prediction_{fold}").transform(scored)
        prediction_exprs.append(f"if(fold = {fold}, prediction_{fold}, NULL)")
    prediction = expr(f"coalesce({', '.join(prediction_exprs)})")
    return scored.withColumn("prediction", prediction), PipelineModel(
        [*encoder.stages, final_model]
    )


def _fill_with_out_of_group_mean(df: DataFrame, group_col: str) -> DataFrame:
    """Fill null predictions with the mean label of other groups, when one fold has all labels."""
    agg_exprs = {
        "own_sum": "sum(cast(label AS decimal(28,12)))",
        "own_count": "count(label)",
    }
    label_sum, label_count = aggregate(df, [], **agg_exprs).first()
    mean = (
        f"try_divide({label_sum:f} - coalesce(own_sum, 0), {label_count} - own_count)"
    )
    with_totals = lookup_join(df, aggregate(df, [group_col], **agg_exprs), group_col)
    return with_totals.withColumn(
        "prediction", expr(f"coalesce(prediction, double({mean}))")
    )
