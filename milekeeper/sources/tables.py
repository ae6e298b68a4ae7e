"""Read and validate input tables, each stored as a `<name>.parquet` file or directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from milekeeper.errors import SchemaError
from milekeeper.operators.sizes import repartition_small_scan
from milekeeper.schema import (
    ACTIVITY,
    ACTIVITY_FEED,
    CALENDAR_FEED,
    DICTIONARY_FEED,
    LOYALTY,
    MEMBER,
    MEMBER_FEED,
    ROW_ID,
    to_ddl,
)

INPUT_TYPES = {
    "raw_members": MEMBER_FEED.types,
    "raw_activity": ACTIVITY_FEED.types,
    "raw_calendar": CALENDAR_FEED.types,
    "raw_dictionary": DICTIONARY_FEED.types,
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "feed": "string",
        "csv_text": "string",
    },
    "loaded_members": LOYALTY.types,
    "loaded_activity": ACTIVITY.types,
    "pilot_members": LOYALTY.types,
    "pilot_activity": ACTIVITY.types,
    "key_changes": {
        "change_id": "bigint",
        "old_number": "bigint",
        "new_number": "bigint",
    },
    "delete_requests": {"request_id": "bigint", MEMBER: "bigint"},
}

# ID columns of the tables that are much more expensive to parse than to scan.
_TEXT_TABLE_IDS = {
    "raw_members": ROW_ID,
    "raw_activity": ROW_ID,
    "csv_files": "file_id",
}

# Columns needed only by streaming jobs.
_ARRIVAL_TYPES = {"raw_activity": {"delivered_at": "timestamp_ntz"}}

# Approximate micro-batch size per cluster core when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, failing on missing columns and dropping extra ones."""
    df = spark.read.parquet(table_path(data_dir, name))
    columns = list(INPUT_TYPES[name])
    require_columns(df, columns, name)
    if name in _TEXT_TABLE_IDS:
        df = repartition_small_scan(df, _TEXT_TABLE_IDS[name])
    return df if df.columns == columns else df.selectExpr(*columns)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_loaded(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the typed member and activity tables, which most jobs use together."""
    return read_tables(spark, data_dir, "loaded_members", "loaded_activity")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and new files, using an explicit schema."""
    reader = spark.readStream.schema(
        to_ddl(INPUT_TYPES[name] | _ARRIVAL_TYPES.get(name, {}))
    )
    # By default, Spark ignores files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * cores)
    # The file source requires a directory or glob; adding braces lets it read a single file too.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise a `SchemaError` that identifies `source` if any required column is missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing)}")


def require_types(df: DataFrame, expected_types: dict[str, str], source: str) -> None:
    """Raise `SchemaError` unless every required column exists with exactly the expected type."""
    require_columns(df, expected_types, source)
    mismatches = [
        f"{name} is {actual_type}, not {expected_types[name]}"
        for name, actual_type in df.dtypes
        if expected_types.get(name, actual_type) != actual_type
    ]
    if mismatches:
        raise SchemaError(
            f"{source} has columns of the wrong type: {'; '.join(mismatches)}"
        )
