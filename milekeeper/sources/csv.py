"""CSV I/O: read raw feeds as string columns, and read and write typed tables for bulk loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, raise_error, transform, when

from milekeeper.errors import SchemaError
from milekeeper.functions import csv_text
from milekeeper.functions.cells import ISO_DATE_FORMAT
from milekeeper.operators.conversion import add_pushdown_barrier, normalize_column_names
from milekeeper.operators.grouping import planning_sample
from milekeeper.schema import ROW_ID, Feed, to_ddl
from milekeeper.sources.files import Location
from milekeeper.sources.lines import LINE_BITS, CsvFiles
from milekeeper.sources.scratch import stage

# The null marker expected by SQL bulk loaders.
NULL_TOKEN = r"\N"

# UTF-8 with a header row. Quotes are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TYPED_CSV_OPTIONS = _DIALECT | {"nullValue": NULL_TOKEN}

# Multiline CSV is not splittable (one task reads each file), so cap the output file size.
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str) -> None:
    """Write bulk-load CSV to a new directory: ISO dates, plain decimals and `\\N` for null."""
    writer = df.write.options(
        **_TYPED_CSV_OPTIONS,
        dateFormat=ISO_DATE_FORMAT,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
    writer.csv(folder)


def read_typed_csv(
    spark: SparkSession, paths: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Read bulk-load CSV, matching columns by position and failing fast on a type mismatch."""
    reader = spark.read.schema(to_ddl(column_types)).options(
        **_TYPED_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(list(paths))


def locate_feeds(spark: SparkSession, folder: str, feeds: Sequence[Feed]) -> list[str]:
    """Resolve the path of each feed in an input directory.

    Looks for a `<name>/` directory or a `<name>.csv` file, then falls back to the CSV file whose
    header contains the feed's columns. Each feed must have exactly one match.
    """
    names = Location(spark, folder).names()
    name_matches = [
        [name for name in (f.name, f"{f.name}.csv") if name in names] for f in feeds
    ]
    headers = {}
    if not all(name_matches):
        csv_names = [
            name
            for name in names
            if name.lower().endswith(".csv") and name[0] not in "._"
        ]
        reader = spark.read.options(**_DIALECT, multiLine=True)
        headers = {name: reader.csv(f"{folder}/{name}").columns for name in csv_names}

    paths = []
    for feed, matches in zip(feeds, name_matches):
        matches = matches or [
            name
            for name, header in headers.items()
            if set(feed.headers) <= set(map(csv_text.standard_column_name, header))
        ]
        if len(matches) != 1:
            expected = (
                f"one {feed.name} input with the columns {', '.join(feed.headers)}"
            )
            raise SchemaError(f"{folder} must have {expected}, but has {matches}")
        paths.append(f"{folder}/{matches[0]}")
    return paths


def read_feed(
    files: CsvFiles,
    feed: Feed,
    ordered: bool = True,
    keep_extra: bool = False,
    sampled: bool = False,
) -> DataFrame:
    """Read a feed's CSV files as string columns, using the feed's column names.

    All files are parsed with the strict dialect in `functions.csv_text`, regardless of size or line
    ending, and a stray or unclosed quote fails the read. After normalization, headers must list the
    same columns in the same order in every file. A missing column is an error. Extra columns are
    dropped unless `keep_extra` is set. Long records are truncated and short ones padded with nulls.

    If `ordered`, `row_id` increases by file name and then record position, and the result is staged
    because order-dependent cleaning steps read it several times. If `sampled`, `planning_sample`
    is applied before the records are parsed.
    """
    headers, records = files.read()
    if sampled:
        records = planning_sample(records)
    header_names = _column_names(headers, files.path)
    if missing := sorted(set(feed.headers) - set(header_names)):
        raise SchemaError(f"{files.path} lacks the columns: {', '.join(missing)}")
    column_to_header = dict(zip(feed.columns, feed.headers))
    if keep_extra:
        column_to_header |= {
            name: name
            for name in header_names
            if name not in (*feed.types, *feed.headers)
        }

    record = col("record")
    is_plain = ~(record.contains('"') | record.contains("\r"))
    cells = when(
        is_plain | csv_text.is_well_formed(record), csv_text.split_cells(record)
    )
    line_number = col(ROW_ID) % 2**LINE_BITS
    error_message = format_string(
        "%s has a stray quote or CR in line %d", lit(files.path), line_number
    )
    parsed_df = records.select(
        ROW_ID, cells.otherwise(raise_error(error_message)).alias("cells")
    )
    column_exprs = [
        f"nullif(get(cells, {header_names.index(header)}), '') AS `{column}`"
        for column, header in column_to_header.items()
    ]
    df = add_pushdown_barrier(parsed_df).selectExpr(ROW_ID, *column_exprs)
    return stage(df) if ordered else add_pushdown_barrier(df.drop(ROW_ID))


def _column_names(headers: DataFrame, path: str) -> list[str]:
    cells = csv_text.split_cells(csv_text.strip_byte_order_mark(col("record")))
    parsed_headers = headers.select(cells.alias("cells"))
    distinct_headers = (
        parsed_headers.groupBy(transform("cells", csv_text.standard_name))
        .agg(F.min("cells"))
        .take(2)
    )
    if len(distinct_headers) > 1:
        raise SchemaError(f"the files in {path} have different headers")
    return normalize_column_names(distinct_headers[0][1]) if distinct_headers else []
