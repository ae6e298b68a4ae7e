"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    collect_by_id,
    replace_random_words,
    generate_text,
    table,
)

VOCABULARY_BY_LANGUAGE = {"aa": VOCABULARY[:200], "bb": VOCABULARY[200:]}
CLEAN_ROWS = [
    (i, generate_text(i, 100, VOCABULARY_BY_LANGUAGE[lang]), lang)
    for i, lang in enumerate(["aa", "aa", "aa", "bb"] * 40)
]
TOXIC_ROWS = [
    (i, f"{generate_text(i, 50)} snarg {generate_text(-i, 50)}", None)
    for i in range(200, 230)
]
BENCHMARK_ITEM = generate_text(999, 15)
INJECTED_ROWS = [
    (300, CLEAN_ROWS[0][1], "aa"),
    (301, replace_random_words(CLEAN_ROWS[1][1], 0, 1), "aa"),
    (302, f"{generate_text(302, 30_000)} {BENCHMARK_ITEM}", "aa"),
    (
        303,
        f"{generate_text(303, 20, VOCABULARY_BY_LANGUAGE['bb'])} ada@example.org",
        "bb",
    ),
    # This row's near-duplicate has a smaller ID, but is dropped as toxic before deduplication.
    (304, TOXIC_ROWS[0][1].replace("snarg", "baba"), "aa"),
]


def write_data_folder(spark, data_dir, rows):
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    tables = {
        "documents": docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": docs_df.selectExpr("doc_id", "int(contains(text, 'snarg')) AS toxic"),
        "benchmark": table(
            spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        spark,
        tmp_path,
        CLEAN_ROWS
        + TOXIC_ROWS
        + INJECTED_ROWS
        + [(*row, None) for row in EDGE_CASE_ROWS],
    )
    expected_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == expected_dtypes
            stage_inputs.append(collect_by_id(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    first_stage, *later_stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, *((name, spy_on_stage(f)) for name, f in later_stages)],
    )
    mixture = corpus_pipeline.run(spark, data_dir).collect()

    non_toxic, deduplicated, decontaminated, redacted = stage_inputs
    assert non_toxic.keys() == {*range(-6, 160), *range(300, 305)}
    assert non_toxic.keys() - deduplicated.keys() == {-2, -1, 300, 301}
    assert deduplicated.keys() - decontaminated.keys() == {302}
    assert {i for i, row in decontaminated.items() if redacted[i] != row} == {303}
    assert redacted[303].text.endswith(" [EMAIL]")
    assert redacted[303].n_chars == len(redacted[303].text)

    token_counts = [
        sum(len(row.text.split()) for row in mixture if row.lang == lang)
        for lang in VOCABULARY_BY_LANGUAGE
    ]
    assert token_counts[0] == pytest.approx(token_counts[1], rel=0.2)
    assert all(row.text == redacted[row.doc_id].text for row in mixture)


def test_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )
