"""Mixing a corpus to target domain weights when domains are only known softly.

A naive Bayes classifier, learned from a labelled table, gives each document a posterior over the
domains. Drawn at rate r, a document with n tokens and posterior p is expected to add r * n * p[d]
tokens to domain d. Projected gradient descent finds non-negative rates that bring these totals to
their targets in the least-squares sense. Everything runs in built-in functions, and nothing is
grouped by domain, so a dominant source costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode_outer,
    expr,
    floor,
    greatest,
    lit,
    log,
    sign,
    split,
    sqrt,
    try_divide,
    when,
)

from milekeeper.llm.corpus import (
    stage_for_join,
    texts,
    deterministic_uniform,
    deduplicate_by_key,
    workspace,
)
from milekeeper.sources.scratch import stage, stage_with_metrics

# The classifier is broadcast. These bound it to 32 MB.
_NUM_BUCKETS = 2**16
_MAX_DOMAINS = 64

_SMOOTHING = 0.1
_MAX_STEP = 1000.0
_STAGING_INTERVAL = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Each domain's log prior, and per hash `bucket` of words its log likelihood `d0`, `d1`, ..."""

    domains: list[str]
    log_priors: list[float]
    log_likelihoods: DataFrame


def fit_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Count the words of all rows (`text`, `domain`). Rows without a domain are ignored."""
    labelled = labelled.selectExpr("text", "string(domain) AS domain").filter(
        "domain IS NOT NULL"
    )
    sizes = dict(labelled.groupBy("domain").count().take(_MAX_DOMAINS + 1))
    if len(sizes) > _MAX_DOMAINS:
        raise ValueError(
            f"there are more than {_MAX_DOMAINS} domains; merge the small ones"
        )
    domains = sorted(sizes)

    in_domain = [
        count_if(col("domain") == d).alias(f"d{i}") for i, d in enumerate(domains)
    ]
    counts = (
        _hash_tokens_to_buckets(labelled, "domain")
        .dropna()
        .groupBy("bucket")
        .agg(count("*").alias("n"), *in_domain)
    )
    counts, (used, *totals) = stage_with_metrics(
        counts, "count(*)", *(f"coalesce(sum(d{i}), 1)" for i in range(len(domains)))
    )
    likelihoods = [
        log((col(f"d{i}") + _SMOOTHING) / (total + _SMOOTHING * used)).alias(f"d{i}")
        for i, total in enumerate(totals)
    ]
    priors = [math.log(sizes[domain] / sum(sizes.values())) for domain in domains]
    return DomainClassifier(domains, priors, counts.select("bucket", *likelihoods))


def compute_mixing_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    tolerance: float = 1e-6,
    max_steps: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Plan a mixture of `epochs` times the corpus' tokens, shared between domains by `weights`.

    Weights default to equal; a domain left out gets none. Returns `doc_id`, `n_tokens` (words
    between white space), `posteriors` by domain, `rate`, and the `copies` drawn at that rate, which
    is the rate rounded up or down by lot. If no rates can meet the targets, these are the closest.

    The document rules of `corpus` apply. A text without tokens has the prior as its posterior and
    rate 0. Equal texts get equal rates. A classifier without domains leaves all other rates at
    `epochs`. No documents, no rows.
    """
    shares = _normalise_domain_weights(classifier.domains, weights)
    with workspace(docs.sparkSession) as keep:
        rows = compute_domain_posteriors(texts(docs), classifier)
        rows = rows.withColumn(
            "rate", when(col("n_tokens") > 0, float(epochs)).otherwise(0.0)
        )
        rows, (tokens,) = stage_with_metrics(rows, "sum(n_tokens)")
        if tokens and classifier.domains:
            rows = _fit_rates(rows, shares * tokens * epochs, tolerance, max_steps)
        named = [
            column
            for i, d in enumerate(classifier.domains)
            for column in (lit(d), f"p{i}")
        ]
        return keep(
            rows.select(
                "doc_id",
                "n_tokens",
                create_map(*named).cast("map<string, double>").alias("posteriors"),
                "rate",
                floor(col("rate") + deterministic_uniform("mixing", seed)).alias(
                    "copies"
                ),
            )
        )


def sample_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Each document as often as `mixing_rates` drew it, with its `rate` and its `copy` from 1.

    All other columns are kept. Columns that already have those two names are replaced.
    """
    drawn = stage_for_join(
        rates.filter("copies > 0").selectExpr("doc_id", "rate", "copies AS copy")
    )
    mixed = deduplicate_by_key(docs).drop("rate", "copy").join(drawn, "doc_id")
    return mixed.withColumn("copy", expr("explode(sequence(1L, copy))"))


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """`doc_id`, `n_tokens` and a posterior `p0`, `p1`, ... per domain, for unique documents.

    Naive Bayes takes every word for independent evidence and so is far too sure of long texts.
    Dividing the log likelihood by the root of the length keeps a mixed text's membership soft.
    """
    domains = range(len(classifier.domains))
    sums = (
        _hash_tokens_to_buckets(docs, "doc_id")
        .join(broadcast(classifier.log_likelihoods), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            count("bucket").alias("n_tokens"),
            *(F.sum(f"d{i}").alias(f"d{i}") for i in domains),
        )
    )
    scores = [
        coalesce(try_divide(f"d{i}", sqrt("n_tokens")), lit(0.0)) + prior
        for i, prior in enumerate(classifier.log_priors)
    ]
    return (
        sums.select(
            "doc_id", "n_tokens", array(*scores).cast("array<double>").alias("scores")
        )
        .withColumn(
            "odds", expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .withColumn(
            "all_odds", expr("aggregate(odds, 0D, (total, more) -> total + more)")
        )
        .selectExpr(
            "doc_id", "n_tokens", *(f"odds[{i}] / all_odds AS p{i}" for i in domains)
        )
    )


def _hash_tokens_to_buckets(rows: DataFrame, key: str) -> DataFrame:
    """The `bucket` of each token. Every row gives at least one, which may be null."""
    words = rows.select(key, explode_outer(split("text", r"\s+")).alias("word"))
    return words.selectExpr(
        key, f"if(word <> '', pmod(xxhash64(word), {_NUM_BUCKETS}), NULL) AS bucket"
    )


def _normalise_domain_weights(
    domains: list[str], weights: Mapping[str, float] | None
) -> np.ndarray:
    if weights is None:
        return np.ones(len(domains)) / max(len(domains), 1)
    unknown = sorted(set(weights) - set(domains))
    if unknown:
        raise ValueError(f"no labelled text has the domains: {', '.join(unknown)}")
    shares = np.array([weights.get(domain, 0) for domain in domains], float)
    if not (shares.sum() > 0 and shares.min() >= 0):
        raise ValueError("weights must not be negative, and one must be positive")
    return shares / shares.sum()


def _fit_rates(
    rows: DataFrame, targets: np.ndarray, tolerance: float, max_steps: int
) -> DataFrame:
    """Minimise the squared gaps between totals and targets, each divided by its domain's supply.

    A step is one distributed sum, and only a number per domain comes back. With that weighting,
    and rates measured per token, a step of length 1 always descends. Longer ones follow Barzilai
    and Borwein, and are taken back if they overshoot.
    """

    def totals(rows: DataFrame, rate: str = "rate") -> np.ndarray:
        sums = (f"sum({rate} * n_tokens * p{i})" for i in range(len(targets)))
        return np.array(rows.selectExpr(*sums).first())

    supply = np.maximum(totals(rows, "1"), 1.0)
    gap = totals(rows) - targets
    length = 1.0
    close = tolerance * targets.sum()
    for step in range(1, max_steps + 1):
        if np.abs(gap).max() <= close:
            break
        pull = -length * gap / supply
        moved = sum(
            (col(f"p{i}") * float(value) for i, value in enumerate(pull)), col("rate")
        )
        trial = rows.withColumn("rate", greatest(moved, lit(0.0)) * sign("n_tokens"))
        change = totals(trial) - targets - gap
        if length > 1 and np.sum((gap + change) ** 2 / supply) > np.sum(
            gap**2 / supply
        ):
            length = 1.0
            continue
        rows, gap = trial if step % _STAGING_INTERVAL else stage(trial), gap + change
        if np.abs(change).max() <= close / _MAX_STEP:
            break
        length = float(
            np.clip(pull @ change / np.sum(change**2 / supply), 1, _MAX_STEP)
        )
    return rows
