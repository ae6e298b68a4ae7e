"""The insults and groups in these tests are made-up words."""

from hashlib import sha256

import pyarrow as pa
import pytest

from milekeeper.llm.queries import toxicity_scores
from milekeeper.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    generate_text,
    table,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_learns_nonlinear_term_interactions(spark):
    # Each adjective is toxic with one group, but non-toxic with the other group or on its own.
    cases = [
        ("grubby zorks", 1),
        ("slimy blips", 1),
        ("grubby blips", 0),
        ("slimy zorks", 0),
    ]
    cases += [("grubby", 0), ("zorks", 0), *[("", 0)] * 4]
    rows = [
        (i, f"{generate_text(i, 15)} {cases[i % 10][0]} {generate_text(-i, 15)}")
        for i in range(2400)
    ]
    docs_df = create_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df, labels(spark, [(i, cases[i % 10][1]) for i in range(2000)])
    )
    scores = collect_by_id(score_toxicity(docs_df, model))
    assert (
        sum((scores[i].score >= 0.7) == cases[i % 10][1] for i in range(2000, 2400))
        >= 396
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    insults = [sha256(str(i).encode()).hexdigest()[:9] for i in range(2500)]
    rows = [
        (i, f"{generate_text(i, 8)} {'' if i % 5 > 1 else insults[i // 20]}")
        for i in range(50_000)
    ]
    label_rows = [(i, int(i % 5 <= 1)) for i in range(50_000)]
    model = fit_toxicity(create_documents_df(spark, rows), labels(spark, label_rows))
    held_out = [
        (i, f"{generate_text(60_000 + i, 8)} {word}")
        for i, word in enumerate(insults + [""] * 500)
    ]
    scores = collect_by_id(score_toxicity(create_documents_df(spark, held_out), model))
    true_positives = sum(scores[i].score >= 0.7 for i in range(2500))
    assert true_positives == 2500
    assert max(scores[i].score for i in range(2500, 3000)) < 0.5


@pytest.mark.parametrize("size, each, together", [(2000, 400, 40), (50_000, 1000, 20)])
def test_learns_toxic_word_pair_without_marginal_signal(spark, size, each, together):
    # The toxicity rate is 11.5% both overall and among texts containing each word of the pair.
    num_toxic = size * 115 // 1000
    num_toxic_per_word = each * 115 // 1000
    cases = [("grubby zorks", 1)] * together
    for word in ("grubby", "zorks"):
        cases += [(f"{word} snarg", 1)] * (num_toxic_per_word - together)
        cases += [(word, 0)] * (each - num_toxic_per_word)
    cases += [("snarg", 1)] * (num_toxic - sum(label for _, label in cases))
    cases += [("", 0)] * (size - len(cases))
    rows = [
        (i, f"{generate_text(i, 30)} {words}") for i, (words, _) in enumerate(cases)
    ]
    label_rows = [(i, label) for i, (_, label) in enumerate(cases)]
    model = fit_toxicity(create_documents_df(spark, rows), labels(spark, label_rows))
    eval_phrases = ["grubby zorks", "grubby", "zorks", ""] * 25
    held_out = [
        (i, f"{generate_text(size + i, 30)} {words}")
        for i, words in enumerate(eval_phrases)
    ]
    scores = collect_by_id(score_toxicity(create_documents_df(spark, held_out), model))
    assert {i for i, row in scores.items() if row.score >= 0.7} == set(range(0, 100, 4))


def test_scores_edge_case_rows_unseen_suffixes_and_long_texts(spark):
    rows = [
        (i, f"{generate_text(i, 40)} {'' if i % 5 else f'Snarg{generate_text(i, 1)}!'}")
        for i in range(600)
    ]
    rows += [
        (1000, f"{generate_text(0, 100_000)} snargest"),
        (1001, generate_text(0, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(600)]
    label_rows += [(0, 1), (1, None), (None, 1), (-1, 0), (7777, 1)]
    docs_df = create_documents_df(spark, rows)
    scores = collect_by_id(
        score_toxicity(
            docs_df,
            fit_toxicity(
                docs_df, labels(spark, label_rows), TrainingConfig(max_examples=500)
            ),
        )
    )
    assert scores.keys() == apply_document_rules(rows).keys()
    assert {i for i, row in scores.items() if row.score >= 0.7} == {
        1000,
        *range(0, 600, 5),
    }
    assert 0 < scores[-1].score == scores[-2].score < 0.5


def test_empty_tables_and_a_single_class(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    untrained_model = fit_toxicity(docs_df, labels(spark, []))
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.5}
    assert score_toxicity(create_documents_df(spark, []), untrained_model).count() == 0
    single_class_model = fit_toxicity(docs_df, labels(spark, [(-4, 0), (-6, 0)]))
    assert {
        row.score for row in score_toxicity(docs_df, single_class_model).collect()
    } == {0.25}


@pytest.mark.parametrize("data, least", [("sample", 0.6), ("large_sample", 0.9)])
def test_held_out_precision_and_recall(request, spark, data, least):
    data_dir = request.getfixturevalue(data)
    labelled_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    true_positives = "sum(predicted * toxic)"
    metrics = labelled_df.selectExpr(
        f"{true_positives} / sum(predicted)", f"{true_positives} / sum(toxic)"
    ).first()
    assert min(metrics) >= least
