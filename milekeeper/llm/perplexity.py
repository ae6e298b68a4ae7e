"""Perplexity scoring with a language model that is too large for a single machine.

A bounded set of common unigrams and bigrams is shipped to every task. Rare n-grams are looked up
on the shard that stores them, so hot keys are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from milekeeper.llm.corpus import texts, total_text_bytes, workspace
from milekeeper.llm.language_model import SLICE_BYTES, LanguageModel, tokenize
from milekeeper.llm.packets import (
    Columns,
    Inbox,
    Packet,
    packets_to_rows,
    concat_columns,
    shuffle_and_reduce,
    filter_by_kind,
    make_packet,
    scatter,
    map_to_packets,
    take_rows,
)
from milekeeper.llm.words import (
    SortedHashIndex,
    mix64,
    pair_hashes,
    run_starts,
    slice_text_batches,
)
from milekeeper.operators.reshape import union_all
from milekeeper.sources.scratch import stage, temporary_staging

# Large corpora are scored in multiple passes to keep the lookups on disk smaller than the corpus.
# More passes are used if a shard would otherwise receive lookups for over _SHARD_BYTES of text.
_SCORING_PASSES = 3
_SMALL_BYTES = 2**26
_SHARD_BYTES = 2**26

_RESPONSE_BATCH_SIZE = 2**19

_SUM_DTYPES = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "weight": np.float64,
    "base_weight": np.float64,
}
_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, weight double, base_weight double"
)


def score_texts(
    docs: DataFrame, model: LanguageModel, smoothing: float = 0.1
) -> DataFrame:
    """Compute the log10 probability of each full text under the model and a unigram baseline.

    Returns `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score`, `score` and
    `perplexity`. The baseline uses additive smoothing, adding `smoothing` to every count.

    The document rules of `corpus` apply. A null or empty text counts as one end-of-text token.
    Identical texts get the same score, up to floating-point summation order. Empty input returns
    an empty DataFrame.
    """
    with workspace(docs.sparkSession) as stage_result:
        docs = texts(docs)
        corpus_bytes = total_text_bytes(docs)
        min_passes = math.ceil(corpus_bytes / model.shards / _SHARD_BYTES)
        num_passes = (
            1 if corpus_bytes < _SMALL_BYTES else max(_SCORING_PASSES, min_passes)
        )
        common = _load_model_entries(
            Inbox(filter_by_kind(model.weights, "common").toArrow()), "common"
        )
        mapper = partial(_score_common, common, model.shards, smoothing)
        splits = [
            docs.filter(pmod(xxhash64("doc_id"), num_passes) == i)
            for i in range(num_passes)
        ]
        scored = union_all(
            _resolve_shard_lookups(map_to_packets(split, mapper), model, smoothing)
            for split in splits
        )

        base_unknown_weight = math.log10(
            smoothing / (model.tokens + smoothing * (model.vocabulary + 1))
        )
        score = col("weight") + expr("n_tokens - n_known") * model.unknown_weight
        return stage_result(
            scored.select(
                "doc_id",
                "n_tokens",
                "n_known",
                (col("base_weight") + col("n_tokens") * base_unknown_weight).alias(
                    "base_score"
                ),
                score.alias("score"),
                F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            )
        )


def _resolve_shard_lookups(
    requests: DataFrame, model: LanguageModel, smoothing: float
) -> DataFrame:
    """Resolve lookups on the model shards, then reduce the partial sums to one row per document."""
    with temporary_staging(requests.sparkSession) as stage_result:
        rare = filter_by_kind(model.weights, "rare")
        reducer = partial(_score_rare, model.shards, smoothing)
        partial_sums = stage(shuffle_and_reduce(model.shards, reducer, requests, rare))
        return packets_to_rows(
            stage_result(
                shuffle_and_reduce(model.shards, _reduce_partial_sums, partial_sums)
            ),
            _SUMS_SCHEMA,
        )


def _score_common(
    common: Columns, shards: int, smoothing: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Packet]:
    """Sum each document's common n-grams locally and emit shard lookup requests for the rest."""
    lookup = partial(_lookup_and_sum, common, SortedHashIndex(common["key"]), smoothing)
    for batch in slice_text_batches(batches, SLICE_BYTES):
        doc_id = batch["doc_id"].to_numpy()
        tokens, n_tokens = tokenize(batch["text"])
        # Keep each document's lookups contiguous so they can be aggregated without a sort.
        doc_idx = np.repeat(np.arange(len(batch)), 2 * n_tokens)
        key = np.column_stack([tokens, pair_hashes(np.roll(tokens, 1), tokens)]).ravel()
        sums, is_hit = lookup(key, doc_idx, doc_id)
        yield from _scatter_by_doc_id(sums | {"n_tokens": n_tokens}, shards)
        misses = np.flatnonzero(~is_hit)
        key, doc_idx = key[misses], doc_idx[misses]
        yield from scatter(key % shards, "questions", key=key, doc_id=doc_id[doc_idx])


def _score_rare(
    shards: int, smoothing: float, shard: int, inbox: Inbox
) -> Iterator[Packet]:
    rare = _load_model_entries(inbox, "rare")
    partial_sums = list(inbox.each("sums"))
    buffered_rows = 0
    lookup = partial(_lookup_and_sum, rare, SortedHashIndex(rare["key"]), smoothing)
    for requests in inbox.each("questions"):
        is_first = run_starts(requests["doc_id"])
        doc_id = requests["doc_id"][is_first]
        doc_idx = np.cumsum(is_first) - 1
        partial_sums.append(lookup(requests["key"], doc_idx, doc_id)[0])
        buffered_rows += len(doc_id)
        if buffered_rows > _RESPONSE_BATCH_SIZE:
            yield from _scatter_by_doc_id(concat_columns(partial_sums), shards)
            partial_sums, buffered_rows = [], 0
    if partial_sums:
        yield from _scatter_by_doc_id(concat_columns(partial_sums), shards)


def _scatter_by_doc_id(sums: Columns, shards: int) -> Iterator[Packet]:
    return scatter(mix64(sums["doc_id"].view(np.uint64)) % shards, "sums", **sums)


def _reduce_partial_sums(shard: int, inbox: Inbox) -> Iterator[Packet]:
    partial_sums = inbox["sums"]
    doc_id, doc_idx = np.unique(partial_sums["doc_id"], return_inverse=True)
    yield make_packet(shard, "sums", **_sum_by_document(partial_sums, doc_idx, doc_id))


def _load_model_entries(inbox: Inbox, kind: str) -> Columns:
    """Load the model entries sorted by key, ending with a zero-weight sentinel."""
    sentinel = {
        "key": np.uint64([2**64 - 1]),
        "weight": np.float32([0]),
        "word_count": np.int64([0]),
    }
    entries = concat_columns([*inbox.each(kind), sentinel])
    return take_rows(entries, np.argsort(entries["key"]))


def _lookup_and_sum(
    entries: Columns,
    known: SortedHashIndex,
    smoothing: float,
    key: np.ndarray,
    owner: np.ndarray,
    doc_id: np.ndarray,
) -> tuple[Columns, np.ndarray]:
    """Return per-document sums over the keys found in `entries`, and a mask of those keys.

    `owner` maps each key to its document's index in `doc_id`.
    """
    entry_idx = known.places(key)
    is_hit = known.hashes[entry_idx] == key
    hits = np.flatnonzero(is_hit)
    entry_idx, owner = entry_idx[hits], owner[hits]
    word_counts = entries["word_count"][entry_idx]
    unigram_idx = np.flatnonzero(word_counts > 0)
    num_docs = len(doc_id)
    sums = {
        "n_tokens": np.zeros(num_docs),
        "n_known": np.bincount(owner[unigram_idx], minlength=num_docs),
        "weight": np.bincount(owner, entries["weight"][entry_idx], num_docs),
        "base_weight": np.bincount(
            owner[unigram_idx],
            np.log10(1 + word_counts[unigram_idx] / smoothing),
            num_docs,
        ),
    }
    typed_sums = {name: sums[name].astype(dtype) for name, dtype in _SUM_DTYPES.items()}
    return {"doc_id": doc_id} | typed_sums, is_hit


def _sum_by_document(
    partial_sums: Columns, owner: np.ndarray, doc_id: np.ndarray
) -> Columns:
    return {"doc_id": doc_id} | {
        name: np.bincount(owner, partial_sums[name], len(doc_id)).astype(dtype)
        for name, dtype in _SUM_DTYPES.items()
    }
