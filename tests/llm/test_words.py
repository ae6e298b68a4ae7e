import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milekeeper.llm.corpus import texts, exclude_documents
from milekeeper.llm.words import SortedHashIndex, split_words, slice_text_batches
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, apply_document_rules, create_documents_df


@settings(database=None, deadline=None)
@given(st.lists(st.text("aAbé\0 \n ", max_size=60), min_size=1, max_size=6))
def test_words_map_one_to_one_to_hashes(contents):
    words = split_words(pa.array(contents))
    expected = [brute_force.tokens(text)[:-1] for text in contents]
    assert words.counts.tolist() == list(map(len, expected))
    pairs = set(zip(words.hashes().tolist(), sum(expected, [])))
    assert (
        len(pairs) == len({key for key, _ in pairs}) == len({word for _, word in pairs})
    )


def test_long_word_hashes_depend_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    assert (
        len(np.unique(split_words(pa.array([f"{a}{b}{c} {a}{c}{b} {a}{b}"])).hashes()))
        == 3
    )


def test_batch_slicing_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 5000, 10, 10, 900, 0)]}
    )
    slices = list(slice_text_batches([batch, batch.slice(0, 0)], size=1000))
    assert len(slices) > 1 and pa.Table.from_batches(slices) == pa.table(batch)


def test_document_rules(spark):
    actual = texts(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        apply_document_rules(EDGE_CASE_ROWS).items()
    )


def test_exclude_documents_preserves_columns_in_order(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "map(1, 2) AS `a.b`", "*"
    )
    filtered_df = exclude_documents(docs_df, docs_df.filter("doc_id = -4"))
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [-6, -5, -3, -2, -1]


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("low, high", [(0, 2**64), (0, 100), (2**64 - 100, 2**64)])
def test_hash_index_matches_binary_search_for_uniform_and_skewed_hashes(
    size, low, high
):
    indexed_keys, other_keys = np.random.default_rng(0).integers(
        low, high, (2, size), np.uint64
    )
    hashes = np.sort(indexed_keys)
    lookup_keys = np.r_[indexed_keys, other_keys, np.uint64([0, 2**63, 2**64 - 1])]
    np.testing.assert_array_equal(
        SortedHashIndex(hashes).places(lookup_keys), hashes.searchsorted(lookup_keys)
    )
