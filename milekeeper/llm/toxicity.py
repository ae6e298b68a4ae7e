"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lower-cased word or a short byte prefix of it, which acts as an approximate stem.
Besides a linear weight per term, the model learns pairwise interactions, such as an insult
co-occurring with the mention of a group, where neither term is toxic alone.

Terms are hashed into one large feature space, and every bucket seen in training gets a weight and
latent factors. Almost all terms are uninformative, and regularisation shrinks those to zero.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from milekeeper.llm.corpus import texts, deterministic_uniform, workspace
from milekeeper.llm.factorization import FactorizationMachine, fit_factorization_machine
from milekeeper.llm.words import (
    PUNCTUATION_TRANSLATION,
    positions_within_groups,
    run_starts,
    split_words,
    slice_text_batches,
)
from milekeeper.sources.scratch import stage

_TERM_BITS = 22
_STEM_BYTES = (4, 5, 6, 7)

# A weight gets the base penalty at the significant deviance, which is rarely reached by chance.
# The noise deviance is a floor that caps the penalty, so no term is excluded outright.
_SIGNIFICANT_DEVIANCE = 6.0
_NOISE_DEVIANCE = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Fitting runs on the driver, on all terms of up to `max_examples` texts."""

    max_examples: int = 50_000
    rank: int = 8
    penalty: float = 1.0
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its sorted term hashes. Other terms have zero coefficients."""

    terms: np.ndarray
    machine: FactorizationMachine

    def probability(self, column: pa.Array) -> np.ndarray:
        hashes, text_idx = hash_terms(column)
        starts = hashes.searchsorted(self.terms)
        ends = hashes.searchsorted(self.terms, "right")
        feature_idx = np.repeat(np.arange(len(self.terms)), ends - starts)
        row_idx = text_idx[starts[feature_idx] + positions_within_groups(ends - starts)]
        return self.machine.predict(feature_idx, row_idx, len(column))[0]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full text of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The document rules of `corpus` apply. Null labels are ignored. Duplicate texts are merged into
    one example with their mean label. With no examples every score is 0.5, and with a single class
    every score is the smoothed class prior.
    """
    with workspace(docs.sparkSession), tempfile.TemporaryFile() as file:
        examples = texts(docs).join(broadcast(_sample_labels(labels, config)), "doc_id")
        examples = examples.groupBy("text").agg(avg("toxic").alias("toxic"))
        return _fit_sparse_model(
            _DiskBackedExamples(stage(_encode_examples(examples)), file), config
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each `doc_id` with a `score` from 0 to 1, based only on the document's full text.

    The document rules of `corpus` apply. A null or empty text scores the same as a text with no
    known terms. Identical texts get identical scores. Empty input returns an empty DataFrame.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            # Round to remove floating-point noise in the last digits.
            scores = model.probability(batch["text"]).round(12)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    with workspace(docs.sparkSession) as persist_result:
        return persist_result(
            texts(docs).mapInArrow(score_batches, "doc_id long, score double")
        )


def hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return term hashes and their text indices, deduplicated per text and sorted by hash."""
    words = split_words(pc.utf8_lower(column), PUNCTUATION_TRANSLATION)
    index_bits = 64 - _TERM_BITS
    text_idx = words.owner.astype(np.uint64)
    packed = [words.hashes() << index_bits | text_idx]
    for size in _STEM_BYTES:
        packed.append(
            (~words.prefix_hashes(size) << index_bits | text_idx)[words.lengths >= size]
        )
    packed = np.sort(np.concatenate(packed))
    packed = packed[run_starts(packed)]
    return (packed >> index_bits).view(np.int64), (packed % 2**index_bits).view(
        np.int64
    )


def _sample_labels(labels: DataFrame, config: TrainingConfig) -> DataFrame:
    """Deterministically sample up to `max_examples` valid labels, pre-filtering before the sort."""
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(toxic) AS toxic"
    ).filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample_key = deterministic_uniform("toxicity", config.seed)
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * config.max_examples
    )
    return candidates.orderBy(sample_key, "toxic").limit(config.max_examples)


def _encode_examples(examples: DataFrame) -> DataFrame:
    """Encode each example's terms as 32-bit integers, with its label and a stable sort key."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, text_idx = hash_terms(batch["text"])
            hashes_by_text = np.sort(text_idx << 32 | hashes).astype(np.int32)
            ends = np.cumsum(np.bincount(text_idx, minlength=len(batch)))
            terms = [part.tobytes() for part in np.split(hashes_by_text, ends[:-1])]
            yield pa.record_batch(
                {"key": batch["key"], "toxic": batch["toxic"], "terms": terms}
            )

    keyed = examples.withColumn("key", xxhash64("text"))
    return keyed.mapInArrow(encode_batches, "key long, toxic double, terms binary")


class _DiskBackedExamples:
    """Encoded examples, spilled to a file so that long texts do not accumulate in memory.

    For each entry in `terms`, `counts` holds the number of examples that contain it and `toxic`
    holds the sum of their labels.
    """

    def __init__(self, encoded: DataFrame, file: BinaryIO) -> None:
        counts = np.zeros(2**_TERM_BITS, np.int32)
        toxic_counts = np.zeros(2**_TERM_BITS)
        self._file = file
        self._rows = sorted(
            (key, label, file.tell(), file.write(terms))
            for key, label, terms in encoded.toLocalIterator()
        )
        self.labels = np.array([row[1] for row in self._rows])
        for index, label in enumerate(self.labels):
            terms = self._read(index)
            counts[terms] += 1
            if label:
                toxic_counts[terms] += label
        self.terms = np.flatnonzero(counts)
        self.counts, self.toxic = counts[self.terms], toxic_counts[self.terms]
        self._places = np.cumsum(counts > 0, dtype=np.int32) - 1

    def features(self, index: int) -> np.ndarray:
        """Return one example's features as indices into `terms`."""
        return self._places[self._read(index)]

    def _read(self, index: int) -> np.ndarray:
        _, _, offset, size = self._rows[index]
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), np.int32)


def _fit_sparse_model(
    examples: _DiskBackedExamples, config: TrainingConfig
) -> ToxicityModel:
    """Fit a factorization machine on all terms, then prune terms with all-zero coefficients."""
    bias, weights, factors = fit_factorization_machine(
        examples.features,
        examples.labels,
        examples.counts,
        *_penalties(examples, config.penalty),
        config.rank,
        config.dropout,
        config.seed,
    )
    is_nonzero = (weights != 0) | factors.any(axis=1)
    machine = FactorizationMachine(bias, weights[is_nonzero], factors[is_nonzero])
    return ToxicityModel(examples.terms[is_nonzero], machine)


def _penalties(
    examples: _DiskBackedExamples, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-term regularisation penalties for linear weights and for latent factors."""
    base_rate = examples.labels.sum() / max(len(examples.labels), 1)
    observed = examples.toxic + 0.1
    expected = examples.counts * base_rate + 0.1
    deviance = 2 * (observed * np.log(observed / expected) - observed + expected)
    # A higher deviance is stronger evidence for a term, so its weight is penalised less.
    weight_penalties = (
        penalty * _SIGNIFICANT_DEVIANCE / np.maximum(deviance, _NOISE_DEVIANCE)
    )
    # Deviance does not measure interactions. Factor penalties scale with frequency instead,
    # because frequent terms have more chance co-occurrences.
    return weight_penalties, penalty * np.sqrt(examples.counts) / 2
