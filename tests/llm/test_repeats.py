import random
import re

import numpy as np
import pytest

from milekeeper.llm.repeats import remove_repeats
from milekeeper.llm.suffix_sort import multikey_quicksort
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    replace_random_words,
    generate_text,
)


@pytest.mark.parametrize(
    "rows, width, alphabet",
    [(0, 5, 2), (1, 5, 2), (3000, 11, 2), (500, 50, 256), (200, 9, 1)],
)
def test_multikey_quicksort_sorts(rows, width, alphabet):
    strings = (
        np.random.default_rng(1).integers(alphabet, size=(rows, width)).astype(np.uint8)
    )
    order, is_run_start = multikey_quicksort(strings)
    expected = sorted(map(bytes, strings))
    assert (
        sorted(order) == list(range(rows))
        and list(map(bytes, strings[order])) == expected
    )
    assert is_run_start.tolist() == [
        a != b for a, b in zip(expected, [None, *expected])
    ]


def make_corpus():
    rng = random.Random(0)
    passage = generate_text(1, 30)
    source = generate_text(2, 400, ["ab", "cde", "f", "ghij", "kl"])
    contents = [source] + [
        f"<{i}|{source[7 * i : 7 * i + 47 + i % 6]}|{i}>" for i in range(60)
    ]
    contents += [
        f"{generate_text(i, i % 9)} {passage} {generate_text(-i, i % 7)}"
        for i in range(100)
    ]
    contents += ["".join(rng.choices("aé", [30, 1], k=300)) for _ in range(10)]
    contents += [replace_random_words(generate_text(3, 150), i, 3) for i in range(20)]
    contents += [
        f"{generate_text(4, 20)} " * 5,
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 200,
    ]
    contents += [generate_text(5, 9000), generate_text(5, 9000)[30_000:36_000]]
    return [(i * 37 % 1009, text) for i, text in enumerate(contents)] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "length, bucket_size", [(50, 250_000), (50, 400), (17, 20_000)]
)
def test_removed_bytes_match_brute_force(spark, length, bucket_size):
    rows = make_corpus()
    actual = collect_by_id(
        remove_repeats(create_documents_df(spark, rows), length, bucket_size)
    )
    texts = apply_document_rules(rows)
    assert actual.keys() == texts.keys()
    for doc_id, flags in brute_force.flag_repeated_bytes(texts, length).items():
        row, text_bytes = actual[doc_id], texts[doc_id].encode()
        assert list(map(tuple, row.removed)) == [
            run.span() for run in re.finditer(b"\1+", flags)
        ]
        assert row.kept == bytes(
            byte for byte, is_repeated in zip(text_bytes, flags) if not is_repeated
        )
        assert row.n_bytes == len(text_bytes)


def test_matches_do_not_cross_document_boundaries(spark):
    first = "a" * 10 + "b" * 20
    second = "c" * 20 + "d" * 10
    docs_df = create_documents_df(
        spark, [(1, first), (2, second), (3, first + second)]
    ).coalesce(1)
    assert not any(row.removed for row in remove_repeats(docs_df).collect())


def test_no_documents(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0
