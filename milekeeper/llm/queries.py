"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages` (page_id, url,
html), each stored as `<name>.parquet`. Large outputs are reported as counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from milekeeper.errors import IntegrityError
from milekeeper.llm.corpus import stage_for_join, deduplicate_by_key, workspace
from milekeeper.llm.decontamination import find_contamination
from milekeeper.llm.importance import importance_resample
from milekeeper.llm.labelers import HIGH_CONFIDENCE_KINDS
from milekeeper.llm.language_model import fit_language_model
from milekeeper.llm.mixing import (
    DomainClassifier,
    fit_domain_classifier,
    compute_mixing_rates,
)
from milekeeper.llm.near_duplicates import cluster_near_duplicates
from milekeeper.llm.neighbours import build_index, nearest_neighbours
from milekeeper.llm.perplexity import score_texts
from milekeeper.llm.personal_data import find_personal_data, fit_span_model
from milekeeper.llm.repeats import remove_repeats
from milekeeper.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from milekeeper.llm.warc import PAGE_ID_FIELD, payload_digest, write_archives
from milekeeper.llm.warc_index import normalise_archives, read_index, read_records
from milekeeper.operators.sizes import repartition_small_scan
from milekeeper.sources.scratch import scratch_folder, stage, staging_folder
from milekeeper.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, repartitioning a single small file across all cores."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    return repartition_small_scan(df, df.columns[0])


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents similar to those labelled high quality, at the positive label rate."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    (fraction,) = labels.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()
    target_docs = docs.join(
        stage_for_join(labels.filter("quality = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return importance_resample(docs, target_docs, fraction)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Pitman-Yor language model trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=10)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Fit a domain classifier on the labelled documents, using language as the domain."""
    docs = deduplicate_by_key(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    labelled_ids = stage_for_join(
        read_corpus_table(spark, data_dir, "labels").select("doc_id")
    )
    labelled_docs = docs.join(labelled_ids, "doc_id", "left_semi")
    return fit_domain_classifier(labelled_docs.selectExpr("text", "lang AS domain"))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that give every language the same number of tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_mixing_rates(docs, language_classifier(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark passages and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing 50-byte substrings seen in earlier documents."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to seekable WARC files, then read them back and return per-page metadata."""
    output = output or scratch_folder(spark, "archives")
    with workspace(spark) as persist_result:
        staging_dir = staging_folder(spark)
        write_archives(read_corpus_table(spark, data_dir, "pages"), staging_dir)
        failure = (
            normalise_archives(spark, staging_dir, output)
            .filter("error IS NOT NULL")
            .first()
        )
        if failure:
            raise IntegrityError(f"{failure.source}: {failure.error}")

        headers = col("headers")
        records = stage(
            read_records(read_index(spark, output)).select(
                headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
                headers["warc-type"].alias("record_type"),
                coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                    "stored_in"
                ),
                length("payload").cast("long").alias("payload_bytes"),
                payload_digest("payload").alias("payload_digest"),
            )
        )
        responses = records.filter("record_type = 'response'").drop("record_type")
        return persist_result(
            records.select("page_id", "record_type", "stored_in")
            .join(
                responses.withColumnRenamed("page_id", "response"), "stored_in", "left"
            )
            .selectExpr(
                "page_id",
                "payload_bytes",
                "payload_digest",
                "record_type",
                "if(record_type = 'revisit', response, NULL) AS refers_to",
            )
        )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on two thirds of the labels, holding out the rest for testing."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_in_fold(1, of=3)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those at or above the rejection threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
