"""Validate and parse incoming CSV files. Each file is one row: `file_id`, `feed` and `csv_text`.

Files are processed independently within the scan, so an invalid file never affects another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from milekeeper.functions import csv_text
from milekeeper.operators.conversion import add_pushdown_barrier
from milekeeper.schema import ACTIVITY_FEED, MEMBER_FEED, Feed

IS_OK = "status = 'ok'"

_ACCEPTED_FEEDS = (MEMBER_FEED, ACTIVITY_FEED)


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate each file, adding its `status` and `missing_names`.

    Accepted files carry their normalized header `names` and data `records`; rejected files keep
    `csv_text` for quarantine. The status is the first match among `unknown_feed`, `malformed`,
    `empty`, `bad_header` (an empty or duplicate name) and `missing_columns`, otherwise `ok`.
    """
    required_headers = coalesce(
        *[when(col("feed") == f.name, lit(sorted(f.headers))) for f in _ACCEPTED_FEEDS]
    )
    status = F.expr("""
        CASE WHEN required IS NULL THEN 'unknown_feed'
             WHEN csv_text IS NOT NULL AND records IS NULL THEN 'malformed'
             WHEN names IS NULL THEN 'empty'
             WHEN size(array_except(names, array(''))) < size(names) THEN 'bad_header'
             WHEN size(array_except(required, names)) > 0 THEN 'missing_columns'
             ELSE 'ok'
        END
    """)
    validated = (
        _with_header(files)
        .withColumn("required", required_headers)
        .withColumn("status", status)
    )
    return add_pushdown_barrier(validated).selectExpr(
        *[name for name in files.columns if name != "csv_text"],
        "status",
        "if(status = 'missing_columns', array_join(array_except(required, names), ','), NULL)"
        " AS missing_names",
        f"if({IS_OK}, names, NULL) AS names",
        f"if({IS_OK}, slice(records, 2, size(records)), NULL) AS records",
        f"if({IS_OK}, NULL, csv_text) AS csv_text",
    )


def count_records(inspected_files: DataFrame) -> DataFrame:
    """Replace each accepted file's records with counts of total, short and long records."""
    width_diffs = transform(
        "records", lambda record: csv_text.cell_count(record) - size("names")
    )
    array_exprs = {
        "record_count": "surplus",
        "short_records": "filter(surplus, cells -> cells < 0)",
        "long_records": "filter(surplus, cells -> cells > 0)",
    }
    return (
        inspected_files.withColumn("surplus", width_diffs)
        .withColumns(
            {
                name: F.expr(f"bigint(array_size({expr}))")
                for name, expr in array_exprs.items()
            }
        )
        .drop("names", "records", "surplus")
    )


def refused_files(inspected_files: DataFrame) -> DataFrame:
    """Return the rejected files with their status and full contents."""
    return inspected_files.filter(f"NOT {IS_OK}").select(
        "file_id", "file_name", "feed", "status", "missing_names", "csv_text"
    )


def file_records(inspected_files: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's accepted files into one row per record, with its columns as raw strings.

    `record_no` starts at 1 in each file. Missing cells in a short record are null. `is_long` flags
    records with more cells than the header, and `record` holds the original text.
    """
    column_indices = array(
        *[F.expr(f"int(array_position(names, '{h}')) - 1") for h in feed.headers]
    )
    records = (
        inspected_files.filter(IS_OK)
        .filter(col("feed") == feed.name)
        .select(
            "file_id",
            size("names").alias("width"),
            column_indices.alias("places"),
            "records",
        )
        .select("*", posexplode("records").alias("index", "record"))
        .drop("records")
        .withColumn("cells", csv_text.split_cells(col("record")))
    )
    return add_pushdown_barrier(records).selectExpr(
        "file_id",
        "index + 1L AS record_no",
        "size(cells) > width AS is_long",
        "record",
        *[f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(feed.columns)],
    )


def header_names(files: DataFrame) -> DataFrame:
    """Return the raw name, normalized name and `usable` flag per column of each well-formed file."""
    return (
        add_pushdown_barrier(_with_header(files).select("file_id", "header", "names"))
        .withColumn("repeated", _duplicate_values(sort_array("names")))
        .select("file_id", "repeated", posexplode(arrays_zip("header", "names")))
        .selectExpr(
            "file_id",
            "pos + 1 AS column_no",
            "col.header AS raw_name",
            "col.names AS clean_name",
            "col.names <> '' AND NOT array_contains(repeated, col.names) AS usable",
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add `records` (null if malformed), the `header` cells and their normalized `names`."""
    body = col("body")
    with_body = files.withColumn(
        "body", csv_text.strip_byte_order_mark(col("csv_text"))
    )
    records = when(csv_text.is_well_formed(body), csv_text.records(body))
    return (
        add_pushdown_barrier(with_body.withColumn("records", records).drop("body"))
        .withColumn("header", csv_text.split_cells(get("records", 0)))
        .withColumn("names", transform("header", csv_text.standard_name))
    )


def _duplicate_values(sorted_array: Column) -> Column:
    """Return the values that occur more than once in a sorted array."""
    next_values = F.slice(sorted_array, lit(2), size(sorted_array))
    duplicates = zip_with(sorted_array, next_values, lambda x, y: when(x == y, x))
    return array_distinct(array_compact(duplicates))
