from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milekeeper.llm.corpus import texts
from milekeeper.llm.mixing import (
    compute_domain_posteriors,
    sample_mixture,
    fit_domain_classifier,
    compute_mixing_rates,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    generate_text,
    table,
)

VOCABULARY_BY_DOMAIN = {
    "code": VOCABULARY[:120],
    "news": VOCABULARY[60:180],
    "o'clock": VOCABULARY[120:240],
}
DOMAINS = ["code"] * 7 + ["news"] * 2 + ["o'clock"]
ROWS = [
    (i, generate_text(i, 1 + i % 23, VOCABULARY_BY_DOMAIN[DOMAINS[i % 10]]))
    for i in range(3000)
] + EDGE_CASE_ROWS


def create_labelled_df(spark, rows):
    return table(spark, rows, text=pa.string(), domain=pa.string())


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (generate_text(-i, 200, words), domain)
        for domain, words in VOCABULARY_BY_DOMAIN.items()
        for i in range(20)
    ]
    return fit_domain_classifier(
        create_labelled_df(spark, [*rows, (None, "news"), ("no domain", None)])
    )


def compute_expected_tokens(plan):
    return {
        d: sum(row.rate * row.n_tokens * row.posteriors[d] for row in plan.values())
        for d in VOCABULARY_BY_DOMAIN
    }


def test_expected_token_counts_match_domain_targets(spark, classifier):
    weights = {"code": 0.15, "news": 3.85, "o'clock": 6}
    docs_df = create_documents_df(spark, ROWS)
    rates_df = compute_mixing_rates(docs_df, classifier, weights, epochs=2)
    plan = collect_by_id(rates_df)

    token_counts = {
        doc_id: len(text.split()) for doc_id, text in apply_document_rules(ROWS).items()
    }
    assert {doc_id: row.n_tokens for doc_id, row in plan.items()} == token_counts
    token_budget = 2 * sum(token_counts.values())
    assert compute_expected_tokens(plan) == pytest.approx(
        {d: token_budget * w / 10 for d, w in weights.items()}, rel=1e-4
    )
    assert min(row.rate for row in plan.values()) == plan[-1].rate == plan[-3].rate == 0
    assert any(
        0.2 < row.posteriors["news"] < 0.8 for row in plan.values() if row.n_tokens
    )
    is_correct = [
        max(VOCABULARY_BY_DOMAIN, key=plan[i].posteriors.get) == DOMAINS[i % 10]
        for i in range(3000)
    ]
    assert sum(is_correct) > 2800

    mixture = sample_mixture(docs_df, rates_df).collect()
    expected_copies = Counter({i: row.copies for i, row in plan.items()})
    assert Counter(row.doc_id for row in mixture) == expected_copies
    assert all(abs(row.copies - row.rate) < 1 for row in plan.values())
    assert sum(token_counts[row.doc_id] for row in mixture) == pytest.approx(
        token_budget, rel=0.02
    )
    assert {row.score for row in mixture} == {"extra"}


def test_infeasible_target_yields_closest_feasible_rates(spark, classifier):
    rows = [(i, generate_text(i, 400, VOCABULARY[:60])) for i in range(5)]
    rows.append((5, generate_text(5, 198_000, VOCABULARY[:60])))
    plan = collect_by_id(
        compute_mixing_rates(
            create_documents_df(spark, rows), classifier, {"code": 1, "news": 1}
        )
    )
    assert compute_expected_tokens(plan) == pytest.approx(
        {"code": 100_000, "news": 0, "o'clock": 0}, abs=1
    )


def test_rates_solve_non_negative_least_squares(spark, classifier):
    weights = {"code": 0, "news": 0.5, "o'clock": 0.5}
    plan = (
        compute_mixing_rates(create_documents_df(spark, ROWS), classifier, weights)
        .where("n_tokens > 0")
        .collect()
    )
    token_counts, rates = np.array([(row.n_tokens, row.rate) for row in plan]).T
    posteriors = np.array(
        [[row.posteriors[domain] for domain in weights] for row in plan]
    )

    residuals = token_counts * rates @ posteriors - token_counts.sum() * np.array(
        list(weights.values())
    )
    gradient = posteriors @ (residuals / (token_counts @ posteriors))
    assert (rates == 0).sum() > 1000 and rates.min() == 0
    assert np.abs(np.minimum(rates, gradient)).max() < 0.002


def test_posteriors_plan_has_no_python_udfs_or_cartesian_products(spark, classifier):
    posteriors_df = compute_domain_posteriors(
        texts(create_documents_df(spark, ROWS[:5])), classifier
    )
    plan = posteriors_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_empty_tables_and_unknown_domains(spark, classifier):
    assert compute_mixing_rates(create_documents_df(spark, []), classifier).count() == 0
    plan = collect_by_id(
        compute_mixing_rates(
            create_documents_df(spark, EDGE_CASE_ROWS),
            fit_domain_classifier(create_labelled_df(spark, [])),
        )
    )
    copies = {doc_id: row.copies for doc_id, row in plan.items()}
    assert copies == {-1: 0, -2: 0, -3: 0, -4: 1, -5: 1, -6: 1}
    with pytest.raises(ValueError, match="poems"):
        compute_mixing_rates(
            create_documents_df(spark, EDGE_CASE_ROWS), classifier, {"poems": 1}
        )
