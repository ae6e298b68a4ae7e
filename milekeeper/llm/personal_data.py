"""PII detection and redaction by weak supervision, without hand-labelled spans.

Based on Ratner et al., "Data programming: creating large training sets, quickly", 2016. Pattern,
gazetteer and context labelers vote on every candidate span in the corpus. Spark counts each
combination of votes, and expectation-maximisation estimates each labeler's reliability from their
agreement. The resulting soft labels train a classifier that also uses the span's shape and context
words as features. The classifier makes the final decision for all but the high-confidence kinds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    make_valid_utf8,
    min_by,
    pmod,
    xxhash64,
)

from milekeeper.llm.corpus import texts, deduplicate_by_key, workspace
from milekeeper.llm.factorization import sigmoid
from milekeeper.llm.labelers import (
    HIGH_CONFIDENCE_KINDS,
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidate_spans,
)
from milekeeper.llm.words import slice_text_batches
from milekeeper.sources.scratch import stage

# Prior probabilities that a candidate is PII and that a labeler is correct. The reliability prior
# has a pseudo-count of _PRIOR_VOTES.
_POSITIVE_PRIOR = 0.25
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.9, 20

_NUM_FEATURES = 2**18
_EM_STEPS = 200
_CLASSIFIER_STEPS, _LEARNING_RATE = 300, 0.5

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_SPANS_SPARK_TYPE = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class SpanModel:
    """A PII span classifier, with `reliabilities` by labeler name and hashed feature `weights`."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    threshold: float = 0.5

    def spans(self, text: str) -> list[tuple[str, int, int, float]]:
        """Return (kind, start, end, probability) for each PII span, sorted by kind and start."""
        detected = []
        for span in find_candidate_spans(text):
            probability = 1.0
            if span.kind not in HIGH_CONFIDENCE_KINDS:
                probability = float(
                    sigmoid(self.weights[_features(span, _apply_labelers(span))].sum())
                )
            if probability >= self.threshold:
                detected.append((span.kind, span.start, span.end, probability))
        return sorted(detected, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def fit_span_model(docs: DataFrame, max_examples: int = 50_000) -> SpanModel:
    """Estimate labeler reliabilities from all candidate spans, then train the classifier.

    The training sample is capped at about `max_examples` distinct candidates, stratified equally
    across the observed combinations of kind and votes. The document rules of `corpus` apply. If
    there are no candidates, the classifier just weights the votes by the prior reliability.
    """
    with workspace(docs.sparkSession):
        schema = "kind string, votes array<int>, features array<int>"
        labelled_spans = stage(texts(docs).select("text").mapInArrow(_vote, schema))
        vote_patterns = (
            labelled_spans.groupBy("kind", "votes")
            .count()
            .orderBy("kind", "votes")
            .toArrow()
        )
        reliability = estimate_reliabilities(
            _vote_matrix(vote_patterns), vote_patterns["count"].to_numpy()
        )

        feature_hash = xxhash64("features")
        num_buckets = max(max_examples // max(len(vote_patterns), 1), 1)
        sample = (
            labelled_spans.groupBy(
                "kind", "votes", pmod(feature_hash, num_buckets).alias("place")
            )
            .agg(
                min_by("features", feature_hash).alias("features"),
                F.min(feature_hash).alias("lot"),
            )
            .toArrow()
            .sort_by("lot")
        )
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanModel(
        dict(zip(names, reliability.tolist())), _train_classifier(sample, reliability)
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `probability`) of each full text.

    Offsets are in code points and ends are exclusive. Spans are ordered by `labelers.PII_KINDS`,
    then by start, and may overlap. The document rules of `corpus` apply, so a null text has no
    spans. Empty input returns an empty DataFrame.
    """

    @arrow_udf(_SPANS_SPARK_TYPE)
    def detect_spans(column: pa.Array) -> pa.Array:
        return pa.array(
            [model.spans(text.as_py()) for text in column], pa.list_(_SPAN_ARROW_TYPE)
        )

    with workspace(docs.sparkSession) as stage_result:
        return stage_result(
            texts(docs).select("doc_id", detect_spans("text").alias("spans"))
        )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, and all other text is unchanged. A null text
    stays null. All columns are kept, and rows follow the document rules of `corpus`.
    """

    @arrow_udf("string")
    def redact_texts(column: pa.Array) -> pa.Array:
        """Redact each text, returning null for unchanged ones to avoid sending them to the JVM."""
        contents = (text.as_py() or "" for text in column)
        return pa.array(
            [_mask_spans(text, model.spans(text)) for text in contents], pa.string()
        )

    return deduplicate_by_key(docs).withColumn(
        "text", coalesce(redact_texts(make_valid_utf8("text")), "text")
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, from vote patterns and their counts.

    A single vote gives no evidence of agreement, so only rows with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    positive_rate = 0.5
    for _ in range(_EM_STEPS):
        expected_positives = counts * sigmoid(
            _logit(positive_rate) + votes @ _logit(reliability)
        )
        correct_votes = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        total_votes = counts @ np.abs(votes)
        reliability = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            total_votes + _PRIOR_VOTES
        )
        reliability = reliability.clip(0.5, 0.999)
        positive_rate = (expected_positives.sum() + 1) / (counts.sum() + 2)
    return reliability


def _train_classifier(sample: pa.Table, reliability: np.ndarray) -> np.ndarray:
    """Fit logistic regression on soft labels with AdaGrad, starting from equal labeler weights."""
    weights = np.zeros(_NUM_FEATURES)
    weights[0] = _logit(_POSITIVE_PRIOR)
    signs = np.tile([-1, 1], len(LABELERS))
    weights[1 : len(signs) + 1] = signs * _logit(_PRIOR_RELIABILITY)
    # Apply L2 regularisation to the thousands of shape and word features, but not to the votes.
    l2_penalty = (weights == 0).astype(float)

    labels = sigmoid(
        _logit(_POSITIVE_PRIOR) + _vote_matrix(sample) @ _logit(reliability)
    )
    feature_lists = sample["features"].combine_chunks()
    row_idx = feature_lists.value_parent_indices().to_numpy()
    active_features, feature_idx = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    coefs = weights[active_features]
    l2_penalty = l2_penalty[active_features]
    grad_sq_sum = np.ones(len(active_features))
    for _ in range(_CLASSIFIER_STEPS):
        error = sigmoid(np.bincount(row_idx, coefs[feature_idx], len(labels))) - labels
        gradient = (
            np.bincount(feature_idx, error[row_idx], len(active_features))
            + l2_penalty * coefs
        )
        grad_sq_sum += gradient**2
        coefs -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    weights[active_features] = coefs
    return weights


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    int_list_type = pa.list_(pa.int32())
    for batch in slice_text_batches(batches):
        spans = [
            span
            for text in batch["text"].to_pylist()
            for span in find_candidate_spans(text)
        ]
        votes = [_apply_labelers(span) for span in spans]
        yield pa.record_batch(
            {
                "kind": pa.array([span.kind for span in spans], pa.string()),
                "votes": pa.array(votes, int_list_type),
                "features": pa.array(list(map(_features, spans, votes)), int_list_type),
            }
        )


def _apply_labelers(span: Candidate) -> list[int]:
    return [labeler(span) for labeler in LABELERS]


def _features(span: Candidate, votes: list[int]) -> list[int]:
    """Return indices into the weights, laid out as intercept, two per labeler, hashed features."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "0", span.value))
    features = [
        "",
        f"shape {shape}",
        f"length {len(span.value).bit_length()}",
        *(f"before {word}" for word in span.before),
        *(f"after {word}" for word in span.after),
    ]
    num_reserved = 2 * len(votes) + 1
    hashes = (zlib.crc32(f"{span.kind} {feature}".encode()) for feature in features)
    vote_indices = (
        1 + 2 * labeler_idx + (vote > 0)
        for labeler_idx, vote in enumerate(votes)
        if vote
    )
    return [
        0,
        *vote_indices,
        *(num_reserved + value % (_NUM_FEATURES - num_reserved) for value in hashes),
    ]


def _vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _mask_spans(text: str, spans: list[tuple[str, int, int, float]]) -> str | None:
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]]) if segments else None
