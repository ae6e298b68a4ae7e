import math
from collections import Counter

import pytest

from milekeeper.llm.importance import importance_resample
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    generate_text,
)


def ngrams(text):
    words = text.lower().split()
    return [*words, *zip(words, words[1:])]


def test_log_weights_match_target_to_raw_log_likelihood_ratio(spark):
    raw_rows = [(i, generate_text(i, 30, VOCABULARY[: 4 + i % 5])) for i in range(20)]
    raw_rows += [(20, generate_text(20, 200_000, VOCABULARY[:8])), *EDGE_CASE_ROWS]
    target_rows, num_buckets = raw_rows[:20:5], 2**22
    actual = collect_by_id(
        importance_resample(
            create_documents_df(spark, raw_rows),
            create_documents_df(spark, target_rows),
            0.25,
            num_buckets,
        )
    )

    raw_counts, target_counts = (
        Counter(
            ngram
            for text in apply_document_rules(rows).values()
            for ngram in ngrams(text)
        )
        for rows in (raw_rows, target_rows)
    )
    log_ratios = {}
    for ngram, count in raw_counts.items():
        q = (count + 1) / (raw_counts.total() + num_buckets)
        log_ratios[ngram] = math.log(
            (target_counts[ngram] + num_buckets * q)
            / (target_counts.total() + num_buckets)
            / q
        )
    expected = {
        doc_id: sum(map(log_ratios.get, ngrams(text)))
        for doc_id, text in apply_document_rules(raw_rows).items()
    }
    assert {doc_id: row.log_weight for doc_id, row in actual.items()} == pytest.approx(
        expected
    )

    ranked = sorted(actual.values(), key=lambda row: -row.gumbel_key)
    assert [(row.rank, row.selected) for row in ranked] == [
        (r, r <= 7) for r in range(1, 28)
    ]


def test_selects_unseen_documents_similar_to_target(spark):
    target_vocab = VOCABULARY[:200]
    noise_vocab = VOCABULARY[150:]
    raw_rows = [
        (i, generate_text(i, 80, noise_vocab if i % 3 else target_vocab))
        for i in range(150)
    ]
    target_rows = [(i, generate_text(-i, 300, target_vocab)) for i in range(1, 100)]
    selected_df = importance_resample(
        create_documents_df(spark, raw_rows),
        create_documents_df(spark, target_rows),
        1 / 3,
    ).filter("selected")
    assert set(collect_by_id(selected_df)) == set(range(0, 150, 3))


def test_samples_documents_in_proportion_to_weights(spark):
    raw_df = create_documents_df(
        spark, [(i, "yes" if i % 2 else "no") for i in range(20_000)]
    )
    target_df = create_documents_df(
        spark, [(i, "yes" if i % 4 else "no") for i in range(20_000)]
    )
    sampled = collect_by_id(
        importance_resample(raw_df, target_df, 0.05, buckets=101).filter("selected")
    )
    assert len(sampled) == 1000 and 700 < sum(doc_id % 2 for doc_id in sampled) < 790


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert importance_resample(empty_df, documents_df, 0.5).count() == 0
    assert all(
        abs(row.log_weight) < 1e-9
        for row in importance_resample(documents_df, empty_df, 0.5).collect()
    )
