"""Compare query summaries and digests with brute-force results on the sample dataset."""

import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from milekeeper.llm import queries
from milekeeper.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.samples import collect_by_id


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def digest(values):
    return sha256(",".join(values).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample):
    return dict(read_parquet_rows(sample, "documents", "doc_id", "text"))


def test_cli_selects_high_quality_documents(spark, sample, tmp_path):
    main(["quality_sample", sample, f"{tmp_path}/sample.parquet"])
    selected = dict(read_parquet_rows(tmp_path, "sample", "doc_id", "selected"))
    is_correct = [
        selected[i] == label
        for i, label in read_parquet_rows(sample, "labels", "doc_id", "quality")
    ]
    assert np.mean(is_correct) > 0.9


def test_language_model_scores(spark, sample, texts):
    actual = collect_by_id(queries.language_model_scores(spark, sample))
    training = {
        i: text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 10
    }
    expected = brute_force.compute_unigram_scores(texts, training.values())
    num_training_tokens = sum(expected[i][0] for i in training)
    for i, (num_tokens, num_known, base_score) in expected.items():
        assert actual[i][1:6] == (
            i not in training,
            num_tokens,
            num_known,
            num_training_tokens,
            pytest.approx(base_score, rel=1e-11),
        )
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_benchmark_contamination(spark, sample, texts):
    actual = collect_by_id(queries.benchmark_contamination(spark, sample))
    expected = brute_force.compute_contamination(
        texts, read_parquet_rows(sample, "benchmark", "item_id", "text")
    )
    for i, (num_words, matches, item_ids) in expected.items():
        assert actual[i][1:] == (
            num_words,
            len(matches),
            len(item_ids),
            digest(sorted(map(str, item_ids))),
            bool(matches),
        )


def test_personal_data_spans(spark, sample, texts):
    actual = collect_by_id(queries.personal_data_spans(spark, sample))
    for i, text in texts.items():
        spans = [
            ":".join(map(str, span))
            for span in brute_force.find_validated_pii_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[i][1:6] == (*counts, digest(spans))
        # The high-confidence pattern treats two adjacent card numbers as one invalid match.
        extra_patterns = {
            "account": r"\d{16}(?= \d)|(?<=\d )\d{16}",
            "secret": r'(?i)(?<=token = ")\w+|\bAKIA\w{16}\b',
        }
        spans += [
            f"{k}:{m.start()}:{m.end()}"
            for k in extra_patterns
            for m in re.finditer(extra_patterns[k], text)
        ]
        assert actual[i].spans == ",".join(spans)


def test_repeated_passages(spark, sample, texts):
    actual = collect_by_id(queries.repeated_passages(spark, sample))
    for i, flags in brute_force.flag_repeated_bytes(texts).items():
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(texts[i].encode(), flags)
            if not is_repeated
        )
        num_spans = len(re.findall(b"\1+", flags))
        assert actual[i][1:] == (
            len(flags),
            sum(flags),
            num_spans,
            sha256(retained_bytes).hexdigest(),
        )


def test_embedding_neighbours(spark, large_sample):
    ids, vectors = map(
        np.array,
        zip(*read_parquet_rows(large_sample, "embeddings", "vec_id", "embedding")),
    )
    expected = {
        (query_id, ids[neighbour_idx])
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_idx in np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.embedding_neighbours(spark, large_sample).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
