"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and mix raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
the labels and the benchmark. All stages except the last preserve the input columns.

Each stage drops rows with a null `doc_id` and deduplicates on `doc_id`, keeping the row whose text
sorts last. Null text is treated as empty but remains null in the output. Other columns pass through
regardless of their names and values. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from milekeeper.llm.corpus import exclude_documents
from milekeeper.llm.decontamination import find_contamination
from milekeeper.llm.mixing import sample_mixture, compute_mixing_rates
from milekeeper.llm.near_duplicates import cluster_near_duplicates
from milekeeper.llm.personal_data import fit_span_model, redact
from milekeeper.llm.queries import (
    TOXICITY_THRESHOLD,
    language_classifier,
    read_corpus_table,
    toxicity_model,
)
from milekeeper.llm.toxicity import score_toxicity
from milekeeper.sources.scratch import stage, temporary_staging


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no training labels, none are flagged."""
    scores_df = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return exclude_documents(docs, scores_df.filter(col("score") >= TOXICITY_THRESHOLD))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster. Texts with no words form one cluster."""
    return exclude_documents(docs, cluster_near_duplicates(docs).filter("is_duplicate"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination_df.filter("size(hit_words) > 0"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, and update `n_chars` if present."""
    redacted_df = redact(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance token counts across languages. Adds `rate` and `copy`."""
    return sample_mixture(
        docs, compute_mixing_rates(docs, language_classifier(spark, sf_dir))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with temporary_staging(spark) as persist_result:
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return persist_result(final_transform(spark, docs, sf_dir))
