"""Resumable end-to-end pipeline: clean, load and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milekeeper.functions.cells import ISO_DATE_FORMAT
from milekeeper.operators.reshape import union_with_label
from milekeeper.plans.loading.export import (
    activity_sample,
    export_extract,
    open_extract,
    read_extract,
)
from milekeeper.plans.loading.load import NAMESPACE, load_tables
from milekeeper.plans.loading.warehouse import read_stored, refresh_catalog
from milekeeper.plans.reports.suite import REPORTS, read_reports, write_reports
from milekeeper.schema import ACTIVITY, LOYALTY
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import temporary_staging
from milekeeper.sources.store import Store


def raw_to_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
    date_pattern: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Build `clean`, `tables` and `reports` in the output folder from raw CSV; return the reports.

    Each completed stage records its row counts and lineage: the input file fingerprints or the
    upstream stage's release. A stage is skipped if and only if its lineage is unchanged, so an
    interrupted run resumes where it stopped and changed input never yields stale results.
    """
    clean_dir, tables_dir, reports_dir = (
        f"{output_folder}/{name}" for name in ("clean", "tables", "reports")
    )

    with temporary_staging(spark):
        extract = open_extract(spark, input_folder)
        clean_store = Store(spark, clean_dir)
        fingerprints = run_concurrently(
            spark, *[files.fingerprint for files in extract.values()]
        )
        source = f"files {' '.join(fingerprints)} dated {date_pattern}"
        if _matches_source(clean_store, source):
            clean_store.install_exports()
        else:
            raw_tables = read_extract(extract)
            export_extract(
                clean_store, raw_tables, date_pattern, source, activity_sample(extract)
            )

    source += f", cleaned in release {clean_store.release} for {namespace}"
    if _matches_source(Store(spark, tables_dir), source):
        refresh_catalog(Store(spark, tables_dir))
    else:
        load_tables(spark, clean_dir, tables_dir, namespace, source=source)

    table_store = Store(spark, tables_dir)
    report_store = Store(spark, reports_dir)
    source += f", loaded in release {table_store.release}"
    if not _matches_source(report_store, source):
        write_reports(
            read_stored(table_store, LOYALTY),
            read_stored(table_store, ACTIVITY),
            report_store,
        )
        rows = union_with_label(
            {r.name: report_store.read(r.name).select() for r in REPORTS}, "report"
        )
        report_store.publish(
            source=source, row_counts=dict(rows.groupBy("report").count().collect())
        )
    return read_reports(report_store)


def _matches_source(store: Store, source: str) -> bool:
    return store.notes.get("source") == source
