"""Select raw documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data selection for language models via importance resampling", 2023. The
target and raw corpora each get a bag-of-n-grams model over hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and taking the
top k gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from milekeeper.llm.corpus import texts, deterministic_uniform, workspace
from milekeeper.llm.words import pair_hashes, split_words, slice_text_batches
from milekeeper.operators.ranks import with_position
from milekeeper.sources.scratch import stage


def importance_resample(
    raw_df: DataFrame,
    target_df: DataFrame,
    fraction: float,
    buckets: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Weight every raw document and select a `fraction` of them, rounded to the nearest count.

    Returns `doc_id`, `n_words`, `log_weight`, `gumbel_key`, a 1-based `rank`, and `selected`. The
    top k ranks form a sample of size k. Ranking uses a distributed sort, so k can scale with the data.

    Both inputs follow the document rules of `corpus`. A text without words has log weight 0, as do
    all texts if the target has no words. Ties go to the smaller id. Empty input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be from 0 to 1, not {fraction}")
    with workspace(raw_df.sparkSession) as persist_result:
        raw_df = texts(raw_df)
        log_ratios = compute_log_ratios(
            count_ngrams(texts(target_df), buckets), count_ngrams(raw_df, buckets)
        )
        gumbel = -log(-log(deterministic_uniform("resample", seed)))
        keyed_df = compute_log_weights(raw_df, log_ratios).withColumn(
            "gumbel_key", col("log_weight") + gumbel
        )
        ranked_df, n_docs = with_position(stage(keyed_df), desc("gumbel_key"), "doc_id")
        ranked_df = ranked_df.withColumnRenamed("position", "rank")
        return persist_result(
            ranked_df.withColumn("selected", col("rank") <= round(fraction * n_docs))
        )


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], buckets)[0], minlength=buckets
            )
        used_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used_buckets, "n": counts[used_buckets]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target is smoothed towards the raw model, by one n-gram per bucket, so that a small target
    gives ratios near 1 where it has no evidence.
    """
    buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each document's `n_words` and `log_weight`, the sum of its n-gram log ratios."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bucket_idx, doc_idx, n_words = _hash_ngrams(batch["text"], len(log_ratios))
            log_weights = np.bincount(
                doc_idx, log_ratios[bucket_idx], len(batch)
            ).astype(np.float64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "log_weight": log_weights,
                }
            )

    return docs.mapInArrow(
        score_partition, "doc_id long, n_words long, log_weight double"
    )


def _hash_ngrams(
    column: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each unigram and bigram's bucket and document index, and each document's word count."""
    words = split_words(pc.utf8_lower(column))
    hashes = words.hashes()
    same_doc = words.owner[1:] == words.owner[:-1]
    ngrams = np.r_[hashes, pair_hashes(hashes[:-1], hashes[1:])[same_doc]]
    doc_idx = np.r_[words.owner, words.owner[1:][same_doc]]
    return (ngrams % buckets).astype(np.intp), doc_idx, words.counts
