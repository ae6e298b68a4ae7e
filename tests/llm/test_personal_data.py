"""All names, addresses, numbers and keys in these tests are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milekeeper.llm.labelers import HIGH_CONFIDENCE_KINDS, find_candidate_spans
from milekeeper.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    redact,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    generate_text,
)

TEXT_FRAGMENTS = [
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "a",
    "é",
    "😀",
    "0",
    "1",
    "25",
    "256",
    "b.c",
    "1.2.3",
    "4111111111111111",
    "555 0100 77",
]

REDACTIONS = {
    "😀 write to ada.9@mail.example.org.": "😀 write to [EMAIL].",
    "from 192.0.2.7 or +1 (202) 555-0143": "from [IP] or [PHONE]",
    "paid with 4111 1111 1111 1111 today": "paid with [CARD] today",
    "root@192.0.2.7 overlaps": "[EMAIL] overlaps",
    "please call 202-555-0188 now": "please call [LOCAL_PHONE] now",
    "my ssn is 219-09-9999": "my ssn is [NATIONAL_ID]",
    "we met Maria Schmidt and Dr. Quill Farrow": "we met [NAME] and Dr. [NAME]",
    'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
    "iban GB82 WEST 1234 5698 7654 32, born 1980-02-29": "iban [ACCOUNT], born [BIRTH_DATE]",
    "or ada [at] example [dot] org": "or [SPELLED_EMAIL]",
}
NON_PII_TEXTS = [
    "commit 9f86d081884c7d659a2feaa0c55ad015 of 2021-03-04",
    "order 4111111111111112 of version 1.2.3.400",
    "the General Public License, The The and 000-00-0000",
]


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_high_confidence_spans_match_reference_patterns(text):
    actual = [
        span[:3]
        for span in find_candidate_spans(text)
        if span.kind in HIGH_CONFIDENCE_KINDS
    ]
    assert actual == brute_force.find_validated_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1 ", "a-", "a (at) "])
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    assert find_candidate_spans(f"{unit * 200_000} , x@y.z")[0].value in (
        "x@y.z",
        "1.1.1.1",
    )


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.97, 0.9, 0.75, 0.6])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.4, 0.6])
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random((50_000, 4)) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


@pytest.fixture(scope="module")
def rows():
    contents = [*REDACTIONS, *NON_PII_TEXTS]
    contents += [
        f"{generate_text(i, 6)} {text} {generate_text(-i, 4)}"
        for i, text in enumerate(contents * 15)
    ]
    return [
        *enumerate(contents),
        (999, f"{generate_text(0, 100_000)} last@example.org"),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    return fit_span_model(create_documents_df(spark, rows))


def test_redacts_pii_and_preserves_other_text(spark, rows, model):
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact(docs_df, model)
    actual = collect_by_id(redacted_df)
    expected = [*REDACTIONS.values(), *NON_PII_TEXTS]
    assert [actual[i].text for i in range(len(expected))] == expected
    assert actual[999].text == f"{generate_text(0, 100_000)} [EMAIL]"
    assert (actual[-1].text, actual[-2].text, redacted_df.columns) == (
        None,
        "",
        docs_df.columns,
    )


def test_high_confidence_spans_are_always_retained(spark, rows, model):
    actual = collect_by_id(find_personal_data(create_documents_df(spark, rows), model))
    high_confidence_spans = {
        i: [span[:3] for span in row.spans if span.kind in HIGH_CONFIDENCE_KINDS]
        for i, row in actual.items()
    }
    assert high_confidence_spans == {
        i: brute_force.find_validated_pii_spans(text)
        for i, text in apply_document_rules(rows).items()
    }


def test_untrained_model_falls_back_to_labeler_votes(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_span_model(empty_df)
    assert find_personal_data(empty_df, untrained_model).count() == 0
    assert [
        span[0] for span in untrained_model.spans("ssn 219-09-9999 in Big Town")
    ] == ["national_id"]
