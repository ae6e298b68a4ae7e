import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milekeeper.llm import language_model, perplexity
from milekeeper.llm.language_model import SamplerConfig, fit_language_model
from milekeeper.llm.packets import Inbox, make_packet
from milekeeper.llm.perplexity import score_texts
from milekeeper.llm.seating import sample_table_counts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
)

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=1)


def compute_seating_weights(num_customers, new_table_weight, discount):
    """Return the weight of each Chinese restaurant process seating, keyed by table sizes."""
    weights = Counter({(): 1.0})
    for _ in range(num_customers):
        previous, weights = weights, Counter()
        for tables, weight in previous.items():
            weights[*tables, 1] += weight * new_table_weight
            for i, size in enumerate(tables):
                weights[*tables[:i], size + 1, *tables[i + 1 :]] += weight * (
                    size - discount
                )
    return weights


@pytest.mark.parametrize("customers, pull", [(1, 2.0), (2, 0.3), (7, 0.05), (7, 4.0)])
def test_sampled_table_counts_match_exact_distribution(customers, pull):
    weights = compute_seating_weights(customers, pull, 0.75)
    expected = (
        np.bincount(list(map(len, weights)), list(weights.values())) / weights.total()
    )
    samples = sample_table_counts(
        np.full(50_000, customers),
        np.full(50_000, pull),
        0.75,
        np.random.default_rng(0),
    )
    assert np.bincount(samples, minlength=customers + 1) / 50_000 == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("pull", [1e-6, 1.0, 30.0, 300.0, 1e5])
def test_approximate_sampler_matches_exact_sampler_at_cutoff(pull):
    exact, approximate = (
        sample_table_counts(
            np.full(3000, customers),
            np.full(3000, pull),
            0.75,
            np.random.default_rng(0),
        )
        for customers in (512, 513)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.05, abs=0.2)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.2, abs=0.1)


def generate_markov_text(seed, num_words):
    """Generate text where each word has three likely successors, with occasional rare words."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(num_words):
        state = (state * 7 + rng.randrange(3)) % len(VOCABULARY)
        words.append(
            VOCABULARY[state] if rng.random() < 0.97 else f"Rare{rng.randrange(30_000)}"
        )
    return " ".join(words)


def test_counts_are_exact_and_held_out_text_beats_the_baseline(spark):
    training = [(i, generate_markov_text(i, 300)) for i in range(60)] + [
        (60, generate_markov_text(60, 600_000)),
        *EDGE_CASE_ROWS,
    ]
    held_out = [(i, generate_markov_text(i, 300)) for i in range(100, 110)]
    shuffled = [(200, " ".join(sorted(held_out[0][1].split()))), (201, held_out[0][1])]
    rows = training + held_out + shuffled

    model = fit_language_model(
        create_documents_df(spark, training),
        SamplerConfig(burn_in=1, samples=2),
        block_bytes=2**20,
    )
    actual = collect_by_id(score_texts(create_documents_df(spark, rows), model))
    expected = brute_force.compute_unigram_scores(
        apply_document_rules(rows), apply_document_rules(training).values()
    )
    assert model.shards > 1 and actual.keys() == expected.keys()
    assert model.tokens == sum(
        expected[doc_id][0] for doc_id in apply_document_rules(training)
    )
    for doc_id, row in actual.items():
        assert row[1:4] == pytest.approx(expected[doc_id], rel=1e-9)
    assert all(
        actual[doc_id].base_score / 2 < actual[doc_id].score < 0
        for doc_id, _ in held_out
    )
    assert actual[200].perplexity > 20 * actual[100].perplexity
    assert actual[201].score == pytest.approx(actual[100].score)


def test_single_seating_corpus_matches_closed_form_probabilities(spark):
    model = fit_language_model(create_documents_df(spark, [(1, "a b")]), FAST_SAMPLER)
    actual = collect_by_id(
        score_texts(
            create_documents_df(spark, [(1, "A b"), (2, "b"), (3, "new")]), model
        )
    )

    oov_prob = (1 + 0.6 * 3) / (1 + 3) / 4
    unigram_prob = (1 - 0.6) / (1 + 3) + oov_prob
    backoff = (1 + 0.75) / (1 + 1)
    bigram_prob = (1 - 0.75) / (1 + 1) + backoff * unigram_prob
    expected = [
        bigram_prob**3,
        backoff * unigram_prob * bigram_prob,
        backoff * oov_prob * unigram_prob,
    ]
    assert [10 ** actual[doc_id].score for doc_id in (1, 2, 3)] == pytest.approx(
        expected, rel=1e-5
    )


def test_empty_tables(spark):
    model = fit_language_model(create_documents_df(spark, []), FAST_SAMPLER)
    assert score_texts(create_documents_df(spark, []), model).count() == 0
    (row,) = score_texts(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)


def make_inbox(packets):
    return Inbox(pa.Table.from_pylist([packet._asdict() for packet in packets]))


@pytest.mark.parametrize("discount", [0.2, 0.75])
def test_stirling_numbers_are_cached_per_discount(monkeypatch, discount):
    sampler_args = (np.full(50_000, 7), np.ones(50_000))
    rng = np.random.default_rng(0)
    sample_table_counts(*sampler_args, discount, rng)
    monkeypatch.setattr(np, "logaddexp", lambda *_: pytest.fail("computed again"))
    samples = sample_table_counts(*sampler_args, discount, rng)
    weights = compute_seating_weights(7, 1.0, discount)
    expected = (
        np.bincount(list(map(len, weights)), list(weights.values())) / weights.total()
    )
    assert np.bincount(samples, minlength=8) / 50_000 == pytest.approx(
        expected, abs=0.01
    )


def test_table_count_packets_contain_only_per_shard_sums():
    bigrams = {"context": np.int32([0, 0, 2]), "word": np.int32([1, 0, 1])}
    inbox = make_inbox(
        language_model._emit_table_counts("tally", 2, 1, bigrams, np.int64([1, 2, 300]))
    )
    actual = [
        {role: list(sums) for role, sums in payload.items()}
        for payload in inbox.each("tally")
    ]
    assert actual == [{"context": [3, 0, 300]}, {"word": [2, 301]}]


def test_token_lookups_preserve_input_order():
    batch = pa.record_batch(
        {
            "doc_id": [7, 3],
            "text": [generate_markov_text(7, 50), generate_markov_text(3, 20)],
        }
    )
    empty_entries = perplexity._load_model_entries(
        make_inbox([make_packet(0, "rare")]), "common"
    )
    inbox = make_inbox(perplexity._score_common(empty_entries, 1, 0.1, [batch]))
    assert list(inbox["questions"]["doc_id"]) == [7] * 2 * 51 + [3] * 2 * 21
