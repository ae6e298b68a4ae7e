"""Fit a hierarchical Pitman-Yor bigram language model to a full corpus by Gibbs sampling.

Based on Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", 2006. In
Chinese restaurant process terms, each context word has a restaurant whose customers are the words
that follow it. Every table adds a customer to a single parent restaurant shared by all contexts,
whose base distribution is uniform over the vocabulary plus one unknown word.

The vocabulary is hash-partitioned into shards, and the bigrams into a square grid of blocks keyed
by context shard and word shard. This spreads even the most frequent context or word across tasks.
Each sweep has two phases. First, the shards resample the parent's table counts and draw each word's
parent probability and an auxiliary variable for its own restaurant. Bigrams are conditionally
independent given those draws, so the blocks then resample their table counts in parallel and send
them back to the shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from milekeeper.llm.corpus import texts, total_text_bytes, workspace
from milekeeper.llm.packets import (
    Columns,
    Inbox,
    Packet,
    shuffle_and_reduce,
    filter_by_kind,
    make_packet,
    scatter,
    map_to_packets,
    take_rows,
)
from milekeeper.llm.seating import sample_table_counts
from milekeeper.llm.words import (
    SortedHashIndex,
    pair_hashes,
    run_starts,
    split_words,
    slice_text_batches,
)
from milekeeper.sources.scratch import stage_with_metrics

# The token that ends every text. It is also the context of a text's first word.
END_TOKEN = np.uint64(0)

SLICE_BYTES = 5 * 2**20

# Words and pairs above this fraction of all tokens are "common", which bounds their number.
_COMMON_FREQUENCY_THRESHOLD = 2.0**-19

_ROLES = ("context", "word")


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both levels, and the number of burn-in and sampling sweeps."""

    discount: float = 0.75
    strength: float = 1.0
    parent_discount: float = 0.6
    parent_strength: float = 1.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


@dataclass(frozen=True)
class LanguageModel:
    """Averaged predictive probabilities in back-off form, stored as `weights` keyed by 64-bit hash.

    A text's log10 probability is the sum of the weights of its tokens and of its known pairs. A
    word's weight is its log probability in the parent plus its log back-off weight as a context.
    A pair's weight corrects those two terms to the pair's own averaged probability. Packets of kind
    "common" hold a bounded number of entries; "rare" entries are hash-partitioned over `shards`.
    """

    weights: DataFrame
    shards: int
    tokens: int
    vocabulary: int
    unknown_weight: float


class _ParentTotals(NamedTuple):
    """Customer and table counts of the parent restaurant after one sweep."""

    customers: int
    tables: int


def fit_language_model(
    docs: DataFrame, sampler: SamplerConfig = SamplerConfig(), block_bytes: int = 2**24
) -> LanguageModel:
    """Fit the model on all tokens. Each block holds the pairs of about `block_bytes` of text.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. The
    document rules of `corpus` apply, so a null text yields only the end token. For empty input the
    model contains only the unknown word, with probability 1.
    """
    with workspace(docs.sparkSession) as persist_result:
        docs = texts(docs)
        side = max(1, math.ceil(math.sqrt(total_text_bytes(docs) / block_bytes)))
        n_blocks = side * side
        words_df, (vocabulary, n_tokens) = _stage_with_totals(
            shuffle_and_reduce(
                side,
                _reduce_word_counts,
                map_to_packets(docs, partial(_count_words, side)),
            ),
            "words",
            "tokens",
        )
        pair_counts_df = map_to_packets(docs, partial(_count_pairs, side))
        pairs_df, (singleton_tables, repeated_tables) = _stage_with_totals(
            shuffle_and_reduce(
                n_blocks,
                partial(_reduce_pair_counts, sampler, side),
                pair_counts_df,
                _replicate_to_blocks(words_df, "words", side),
            ),
            "lone",
            "tables",
        )

        tables_df, parent, parent_samples, sample_dfs = (
            pairs_df,
            _ParentTotals(0, vocabulary),
            [],
            [],
        )
        last_sweep = sampler.burn_in + sampler.samples
        for sweep in range(last_sweep + 1):
            parent = parent._replace(customers=singleton_tables + repeated_tables)
            parent_inputs = (
                filter_by_kind(words_df, "words"),
                filter_by_kind(pairs_df, "lone tally"),
                filter_by_kind(tables_df, "tally"),
            )
            resample_parent = partial(
                _resample_parent_tables, sampler, sweep, parent, vocabulary
            )
            draws_df, (parent_tables,) = _stage_with_totals(
                shuffle_and_reduce(side, resample_parent, *parent_inputs), "seats"
            )
            parent = parent._replace(tables=parent_tables)
            if sweep > sampler.burn_in:
                state_df = filter_by_kind(tables_df, "tables").unionByName(
                    _replicate_to_blocks(draws_df, "seats", side)
                )
                sample_dfs.append(
                    state_df.withColumn(
                        "kind", expr(f"kind || ' {len(parent_samples)}'")
                    )
                )
                parent_samples.append(parent)
            if sweep < last_sweep:
                resample_pairs = partial(_resample_pair_tables, sampler, sweep, side)
                pair_inputs = filter_by_kind(
                    pairs_df, "repeated"
                ), _replicate_to_blocks(draws_df, "draws", side)
                tables_df, (repeated_tables,) = _stage_with_totals(
                    shuffle_and_reduce(n_blocks, resample_pairs, *pair_inputs), "tables"
                )

        averager = _PosteriorAverager(
            sampler, parent_samples, vocabulary, n_tokens, side
        )
        count_dfs = filter_by_kind(pairs_df, "lone", "repeated"), _replicate_to_blocks(
            words_df, "words", side
        )
        weights_df = persist_result(
            shuffle_and_reduce(n_blocks, averager.weights, *count_dfs, *sample_dfs)
        )
        return LanguageModel(
            weights_df,
            n_blocks,
            n_tokens,
            vocabulary,
            math.log10(averager.unseen().mean()),
        )


def tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts in order, and the token count of each text.

    Since each text ends with `END_TOKEN`, rolling the hashes by one gives every token's context.
    """
    words = split_words(column)
    return (
        np.insert(words.hashes(), np.cumsum(words.counts), END_TOKEN),
        words.counts + 1,
    )


def _stage_with_totals(packets: DataFrame, *kinds: str) -> tuple[DataFrame, list[int]]:
    """Stage the packets and return them with the sum of `total` for each of `kinds`."""
    return stage_with_metrics(
        packets, *(f"coalesce(sum(if(kind = '{k}', total, 0)), 0)" for k in kinds)
    )


def _replicate_to_blocks(packets: DataFrame, kind: str, side: int) -> DataFrame:
    """Replicate each shard's packet across its grid row (as context) and column (as word)."""
    return filter_by_kind(packets, kind).selectExpr(
        f"""inline(flatten(transform(sequence(0, {side - 1}), other -> array(
            struct(shard * {side} + other AS shard, 'context {kind}' AS kind),
            struct(other * {side} + shard AS shard, 'word {kind}' AS kind)))))""",
        "total",
        "payload",
    )


def _count_words(side: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        key, count = np.unique(tokenize(batch["text"])[0], return_counts=True)
        yield from scatter(key % side, "counts", key=key, count=count)


def _reduce_word_counts(shard: int, inbox: Inbox) -> Iterator[Packet]:
    key, count = _merge_counts(
        (part["key"], part["count"]) for part in inbox.each("counts")
    )
    yield make_packet(shard, "words", len(key), key=key, count=count)
    yield make_packet(shard, "tokens", count.sum())


def _count_pairs(side: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Packet]:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        tokens = tokenize(batch["text"])[0]
        keys = np.sort(tokens)
        keys = keys[run_starts(keys)]
        index = SortedHashIndex(keys).places(tokens)
        shard = keys % side
        pair, count = np.unique(np.roll(index, 1) << 32 | index, return_counts=True)
        context, word = pair >> 32, pair & (2**32 - 1)
        block = shard[context] * side + shard[word]
        yield from scatter(
            block,
            "counts",
            context=keys[context],
            word=keys[word],
            count=count.astype(np.int32),
        )


def _reduce_pair_counts(
    sampler: SamplerConfig, side: int, block: int, inbox: Inbox
) -> Iterator[Packet]:
    """Aggregate a block's pair counts by shard-local word index and initialise their table counts.

    A singleton pair always has exactly one table, so only repeated pairs are resampled.
    """
    if "counts" not in inbox:
        return
    context_index, word_index = (
        SortedHashIndex(inbox[f"{role} words"]["key"]) for role in _ROLES
    )
    pair, count = _merge_counts(
        (
            context_index.places(part["context"]) << 32
            | word_index.places(part["word"]),
            part["count"],
        )
        for part in inbox.each("counts")
    )
    pairs = {
        "context": (pair >> 32).astype(np.int32),
        "word": pair.astype(np.int32),
        "count": count,
    }
    singletons = take_rows(pairs, count == 1)
    repeated = take_rows(pairs, count > 1)
    yield make_packet(block, "lone", len(singletons["count"]), **singletons)
    yield from _emit_table_counts(
        "lone tally", side, block, singletons, singletons["count"]
    )
    yield make_packet(block, "repeated", **repeated)
    tables = (repeated["count"] ** sampler.discount).astype(np.int64)
    yield make_packet(block, "tables", tables.sum(), tables=tables)
    yield from _emit_table_counts("tally", side, block, repeated, tables)


def _merge_counts(
    parts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally merge partial counts into sorted distinct keys and their totals."""

    def sum_by_key(pending: list) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*pending))
        # Most counts are 1, and sorting only the keys is much faster than sorting key-count pairs.
        unique_keys, sums = np.unique(keys, return_counts=True)
        repeated_idx = np.flatnonzero(counts > 1)
        np.add.at(
            sums,
            unique_keys.searchsorted(keys[repeated_idx]),
            counts[repeated_idx].astype(sums.dtype) - 1,
        )
        return unique_keys, sums

    pending, n_pending_keys = [], 0
    for part in parts:
        pending.append(part)
        n_pending_keys += len(part[0])
        if n_pending_keys > max(2**20, len(pending[0][0])):
            pending, n_pending_keys = [sum_by_key(pending)], 0
    return sum_by_key(pending)


def _emit_table_counts(
    kind: str, side: int, block: int, pairs: Columns, tables: np.ndarray
) -> Iterator[Packet]:
    """Emit a block's table counts, summed by context and by word, to the corresponding shards."""
    for role, shard in zip(_ROLES, divmod(block, side)):
        yield make_packet(
            shard, kind, **{role: np.bincount(pairs[role], tables).astype(np.int64)}
        )


def _resample_parent_tables(
    sampler: SamplerConfig,
    sweep: int,
    parent: _ParentTotals,
    vocabulary: int,
    shard: int,
    inbox: Inbox,
) -> Iterator[Packet]:
    """Resample one shard's parent table counts and draw the variables its pairs depend on."""
    context_tables, customers = np.zeros((2, len(inbox["words"]["key"])), np.int64)
    totals = dict(zip(_ROLES, (context_tables, customers)))
    for partial_counts in chain(inbox.each("lone tally"), inbox.each("tally")):
        for role, sums in partial_counts.items():
            totals[role][: len(sums)] += sums

    discount = sampler.parent_discount
    strength = sampler.parent_strength
    # Use a shared seed so that every shard draws the same auxiliary variable for the parent.
    shared_rng = np.random.default_rng([sampler.seed, sweep])
    new_table_weight = (
        discount
        * shared_rng.gamma(strength / discount + parent.tables)
        / (vocabulary + 1)
    )
    rng = np.random.default_rng([sampler.seed, sweep, 1, shard])
    tables = sample_table_counts(
        customers, np.full(len(customers), new_table_weight), discount, rng
    )
    yield make_packet(
        shard,
        "seats",
        tables.sum(),
        own_tables=context_tables,
        customers=customers,
        tables=tables,
    )

    # Approximate a Dirichlet draw: the sum over all shards has low variance, so use its mean.
    mass = rng.gamma(customers - discount * tables) + new_table_weight
    probability = mass / (strength + parent.customers)
    context_aux = sampler.discount * rng.gamma(
        sampler.strength / sampler.discount + context_tables
    )
    yield make_packet(
        shard,
        "draws",
        probability=probability.astype(np.float32),
        opening=context_aux.astype(np.float32),
    )


def _resample_pair_tables(
    sampler: SamplerConfig, sweep: int, side: int, block: int, inbox: Inbox
) -> Iterator[Packet]:
    if "repeated" not in inbox:
        return
    pairs = inbox["repeated"]
    context_aux = inbox["context draws"]["opening"][pairs["context"]]
    new_table_weight = context_aux * inbox["word draws"]["probability"][pairs["word"]]
    rng = np.random.default_rng([sampler.seed, sweep, 2, block])
    tables = sample_table_counts(
        pairs["count"], new_table_weight, sampler.discount, rng
    )
    yield make_packet(block, "tables", tables.sum(), tables=tables)
    yield from _emit_table_counts("tally", side, block, pairs, tables)


@dataclass(frozen=True)
class _PosteriorAverager:
    """Averages predictive probabilities over the posterior samples to produce model weights."""

    sampler: SamplerConfig
    parents: list[_ParentTotals]
    vocabulary: int
    tokens: int
    side: int

    def unseen(self) -> np.ndarray:
        """Return, per sample, the probability each word gets from the parent's base distribution."""
        discount = self.sampler.parent_discount
        strength = self.sampler.parent_strength
        base_masses = [
            (strength + discount * p.tables) / (strength + p.customers)
            for p in self.parents
        ]
        return np.array(base_masses) / (self.vocabulary + 1)

    def weights(self, block: int, inbox: Inbox) -> Iterator[Packet]:
        row, column = divmod(block, self.side)
        if row == column:
            weight = self._back_off(inbox).mean(axis=0) * self._in_parent(inbox).mean(
                axis=0
            )
            words = inbox["word words"]
            yield from self._stored(words["key"], weight, words["count"], is_word=True)
        if "lone" in inbox:
            yield from self._pair_weights(inbox)

    def _pair_weights(self, inbox: Inbox) -> Iterator[Packet]:
        contexts = inbox["context words"]
        words = inbox["word words"]
        back_off = self._back_off(inbox)
        parent_probs = self._in_parent(inbox)
        samples = range(len(self.parents))
        mean_tables = np.mean(
            [inbox[f"tables {sample}"]["tables"] for sample in samples], axis=0
        )
        mean_back_off = back_off.mean(axis=0)
        mean_parent_probs = parent_probs.mean(axis=0)
        for kind, tables in (("lone", 1), ("repeated", mean_tables)):
            context, word, count = inbox[kind].values()
            discounted_count = count - self.sampler.discount * tables
            probability = discounted_count / (
                self.sampler.strength + contexts["count"][context]
            )
            for sample in samples:
                probability += (
                    back_off[sample][context]
                    * parent_probs[sample][word]
                    / len(samples)
                )
            lift = probability / (mean_back_off[context] * mean_parent_probs[word])
            key = pair_hashes(contexts["key"][context], words["key"][word])
            yield from self._stored(key, lift, count, is_word=False)

    def _back_off(self, inbox: Inbox) -> np.ndarray:
        """Return the back-off weight (new-table probability) for each sample and context."""
        tables = np.array(
            [
                inbox[f"context seats {s}"]["own_tables"]
                for s in range(len(self.parents))
            ]
        )
        strength = self.sampler.strength
        customers = inbox["context words"]["count"]
        return (strength + self.sampler.discount * tables) / (strength + customers)

    def _in_parent(self, inbox: Inbox) -> np.ndarray:
        """Return the parent's predictive probability for each sample and word."""
        parent_probs = []
        for sample, (parent, base_prob) in enumerate(zip(self.parents, self.unseen())):
            counts = inbox[f"word seats {sample}"]
            discounted_count = (
                counts["customers"] - self.sampler.parent_discount * counts["tables"]
            )
            parent_probs.append(
                discounted_count / (self.sampler.parent_strength + parent.customers)
                + base_prob
            )
        return np.array(parent_probs)

    def _stored(
        self, key: np.ndarray, factor: np.ndarray, count: np.ndarray, is_word: bool
    ) -> Iterator[Packet]:
        entries = {
            "key": key,
            "weight": np.log10(factor).astype(np.float32),
            "word_count": count * is_word,
        }
        is_common = count > _COMMON_FREQUENCY_THRESHOLD * self.tokens
        yield make_packet(0, "common", **take_rows(entries, is_common))
        yield from scatter(
            key[~is_common] % self.side**2, "rare", **take_rows(entries, ~is_common)
        )
