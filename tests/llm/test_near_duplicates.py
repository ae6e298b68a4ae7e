import numpy as np
import pyarrow as pa
import pytest

from milekeeper.llm import probminhash
from milekeeper.llm.near_duplicates import cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    replace_random_words,
    generate_text,
)

LINE = generate_text(1, 12)
BODY = generate_text(2, 60)
VARIANTS = [
    f"{BODY} {LINE}",
    f"{BODY} {f'{LINE} ' * 40}",
    f"{replace_random_words(BODY, 3, 2)} {f'{LINE} ' * 3}",
    BODY.upper(),
    "too short",
    "",
]


def test_signatures_bounds_and_exact_similarity_match_brute_force():
    shingles = probminhash.compute_weighted_shingles(pa.array(VARIANTS), 5)
    signatures = probminhash.compute_signatures(shingles, 4096)
    bounds = probminhash.similarity_bounds(shingles, len(VARIANTS))
    weights = list(map(brute_force.shingle_weights, VARIANTS))
    for a, b in np.ndindex(bounds.shape):
        expected = brute_force.probability_jaccard(weights[a], weights[b])
        assert probminhash.probability_jaccard(shingles, a, b) == pytest.approx(
            expected
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
        assert a == b or bounds[a, b] >= expected - 1e-12


def test_signatures_are_independent_of_batching():
    batch_signatures = probminhash.compute_signatures(
        probminhash.compute_weighted_shingles(pa.array(VARIANTS), 5), 64
    )
    for text, expected in zip(VARIANTS, batch_signatures):
        assert (
            probminhash.compute_signatures(
                probminhash.compute_weighted_shingles(pa.array([text]), 5), 64
            )
            == expected
        ).all()


def make_corpus():
    base_text = generate_text(10, 200)
    passage = generate_text(11, 80)
    long_text = generate_text(12, 30_000)
    contents = [generate_text(100 + i, 20 + i) for i in range(30)]
    contents += [generate_text(13, 50)] * 60
    contents += [replace_random_words(base_text, i, 1 + i % 6) for i in range(90)]
    contents += [f"{passage} {generate_text(200 + i, 5 + i % 30)}" for i in range(60)]
    contents += [
        long_text,
        replace_random_words(long_text, 1, 100),
        long_text[: len(long_text) // 2],
    ]
    for step in range(12):
        contents.append(
            replace_random_words(contents[-1], step, 3)
            if step
            else generate_text(14, 150)
        )
    # Sharing 8 of 10 shingles is exactly at the similarity threshold; 8 of 11 is below it.
    for seed, num_words in ((15, 14), (16, 15)):
        contents += [generate_text(seed, 12), generate_text(seed, num_words)]
    return [
        (i * 37 % 1009, text) for i, text in enumerate(contents + VARIANTS)
    ] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "session, block_bytes", [("spark", 2**21), ("unbroadcast", 10_000)]
)
def test_clusters_match_all_pairs_comparison(request, session, block_bytes):
    rows = make_corpus()
    docs_df = create_documents_df(request.getfixturevalue(session), rows)
    actual = collect_by_id(cluster_near_duplicates(docs_df, block_bytes=block_bytes))
    expected = brute_force.find_near_duplicate_clusters(apply_document_rules(rows))
    assert {doc_id: row.class_id for doc_id, row in actual.items()} == expected
    assert {doc_id for doc_id, row in actual.items() if not row.is_duplicate} == set(
        expected.values()
    )


def test_no_documents(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
