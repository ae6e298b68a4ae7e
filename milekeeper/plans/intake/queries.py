"""Ingestion jobs that read the `csv_files` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milekeeper.plans.cleaning.members import parse_members
from milekeeper.plans.intake import files
from milekeeper.schema import LOYALTY, MEMBER_FEED
from milekeeper.sources.scratch import stage
from milekeeper.sources.store import output_store, publish_table
from milekeeper.sources.tables import read_table

_LINEAGE_COLUMNS = ("file_id", "record_no")


def validate_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each input file's status and record counts, and quarantine rejected files."""
    raw_files = read_table(spark, data_dir, "csv_files")
    validation_results = stage(files.count_records(files.inspect_files(raw_files)))
    publish_table("refused_files", files.refused_files(validation_results), output)
    return validation_results.drop("file_name", "feed", "csv_text")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input header cell with its normalized name and whether that name is usable."""
    raw_files = read_table(spark, data_dir, "csv_files")
    return files.header_names(raw_files.select("file_id", "csv_text"))


def scan_member_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all accepted member files into one typed table with lineage columns.

    Records are not repaired or deduplicated. Rejected files and overlong records are quarantined.
    """
    raw_files = read_table(spark, data_dir, "csv_files").filter(
        col("feed") == MEMBER_FEED.name
    )
    inspected_files = stage(files.inspect_files(raw_files))
    records = files.file_records(inspected_files, MEMBER_FEED)
    parsed_members = parse_members(
        records.filter("NOT is_long").drop("is_long", "record")
    )

    store = output_store(spark, output)
    store.write_all(
        member_records=parsed_members.selectExpr(*_LINEAGE_COLUMNS, *LOYALTY.columns),
        long_records=records.filter("is_long").select(*_LINEAGE_COLUMNS, "record"),
        refused_files=files.refused_files(inspected_files),
    )
    store.publish()
    return store.read("member_records")
