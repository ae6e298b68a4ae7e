"""Read CSV files as numbered records, in parallel even within a single large file.

Spark's CSV reader cannot split multiline CSV, because a split might begin inside a quoted field.
Plain text is always splittable. A multiline record extends from one line with an odd number of
quotes (a *toggle*, as it flips the quote state) to the next. A first pass collects the toggles and
per-split statistics, so that afterwards only multiline records need to be copied or shuffled.
"""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    regexp_count,
    when,
    xxhash64,
)

from milekeeper.errors import IntegrityError
from milekeeper.functions import csv_text
from milekeeper.operators.changes import checksum
from milekeeper.operators.reshape import aggregate
from milekeeper.schema import ROW_ID
from milekeeper.sources.scratch import stage, stage_with_metrics

# A row ID stores the line number in this many low bits and the file index in the high bits.
LINE_BITS = 38

# Broadcast row limit for narrow lookup tables (one row per file, split or multiline-record line).
_BROADCAST_ROWS = 2_000_000
# Up to this many splits, offsets are collected to the driver once, not reread for each broadcast.
_KEPT_SPLITS = 10_000

# Consecutive within a split, with an arbitrary starting value.
_COUNTER = f"monotonically_increasing_id() & {2**33 - 1}"
_IS_BLANK = "line IN ('', chr(13), '\ufeff', '\ufeff' || chr(13))"
_FILE_RUNNING_WINDOW = "OVER (PARTITION BY file ORDER BY start)"

# Line hashes are summed in two halves modulo a prime, so only integer arithmetic is needed.
_PRIME = 2**31 - 1
_HASH_HALVES = {"low": f"(hash & {_PRIME})", "high": "shiftrightunsigned(hash, 33)"}
_DIGEST_TERMS = {f"plain_{half}": bits for half, bits in _HASH_HALVES.items()} | {
    f"weighted_{half}": f"{bits} * (counter % {_PRIME}) % {_PRIME}"
    for half, bits in _HASH_HALVES.items()
}


class CsvFiles:
    """A reader for the CSV files at a path. The first pass runs on construction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        _pin_split_sizes(spark)
        self.spark, self.path = spark, path
        self._lines = spark.read.text(path, lineSep="\n").selectExpr(
            "input_file_name() AS file",
            "input_file_block_start() AS start",
            f"{_COUNTER} AS counter",
            "value AS line",
        )
        self._notes, (self._toggles,) = stage_with_metrics(
            _extract_split_markers(self._lines), "count(toggle)"
        )
        self._splits, (self._split_count, *header_hashes) = stage_with_metrics(
            _splits(self._notes, _numbered_files(self._lines)),
            "count(*)",
            "min(header_hash)",
            "max(header_hash)",
        )
        self._headers_start_alike = header_hashes[0] == header_hashes[1]
        self._apart: tuple[DataFrame, DataFrame] | None = None

    def fingerprint(self) -> str:
        """Hash the file names, lines and line order, independent of timestamps and input splits.

        Each line's hash is weighted by its line number (`counter + shift`).
        """
        shift = f"pmod(shift, {_PRIME})"
        digest_exprs = {
            half: f"sum((weighted_{half} + plain_{half} * {shift}) % {_PRIME}) % {_PRIME}"
            for half in _HASH_HALVES
        }
        return checksum(aggregate(self._splits, ["file"], **digest_exprs))

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return all header `record` variants, and each data `record` with its `row_id`.

        IDs increase by file name and then line number. Empty lines are skipped. Raises
        `IntegrityError` if a toggle does not open or close a quoted field.
        """
        records = self._numbered_lines()
        multiline_records = None
        if self._toggles:
            self._apart = self._apart or self._set_apart(records)
            records, multiline_records = self._apart
        records = records.selectExpr(ROW_ID, "header", "line AS record")
        headers = records.filter(f"{ROW_ID} = header")
        if self._headers_start_alike:
            headers = headers.limit(1)
        if multiline_records is not None:
            records = records.union(multiline_records)
            headers = headers.union(multiline_records)

        record_expr = "if(endswith(record, chr(13)), left(record, length(record) - 1), record) AS record"
        data_records = records.filter(
            f"{ROW_ID} > header AND record NOT IN ('', chr(13))"
        )
        return headers.filter(f"{ROW_ID} = header").selectExpr(
            record_expr
        ), data_records.selectExpr(ROW_ID, record_expr)

    @cached_property
    def _offsets(self) -> DataFrame:
        splits = self._splits.selectExpr(
            "xxhash64(file, start) AS split",
            "first",
            "last",
            "base + shift AS shift",
            "header",
            "has_breaks",
        )
        if 0 < self._split_count <= _KEPT_SPLITS:
            splits = self.spark.createDataFrame(splits.toArrow())
        return _broadcast_if_small(splits, self._split_count)

    def _numbered_lines(self) -> DataFrame:
        input_changed_error = raise_error(
            lit(f"{self.path} has changed while it was read")
        )
        row_id = when(expr("counter BETWEEN first AND last"), expr("counter + shift"))
        return (
            self._lines.withColumn("split", xxhash64("file", "start"))
            .join(self._offsets, "split", "left")
            .select(
                row_id.otherwise(input_changed_error).alias(ROW_ID),
                expr("coalesce(header, 0) AS header"),
                "has_breaks",
                "line",
            )
        )

    def _set_apart(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the single-line records and the reassembled multiline records separately."""
        multiline_index, line_count = self._continued_lines()
        if line_count <= _BROADCAST_ROWS:
            lines = lines.join(broadcast(multiline_index), ROW_ID, "left")
        else:
            candidate_lines = lines.filter("has_breaks").join(
                multiline_index, ROW_ID, "left"
            )
            lines = candidate_lines.unionByName(
                lines.filter("has_breaks IS NOT TRUE"), allowMissingColumns=True
            )
        multiline_records = aggregate(
            lines.filter("first_line IS NOT NULL"),
            [f"first_line AS {ROW_ID}", "header"],
            record=f"array_join(sort_array(collect_list(struct({ROW_ID}, line))).line, chr(10))",
        )
        return lines.filter("first_line IS NULL"), stage(multiline_records)

    def _continued_lines(self) -> tuple[DataFrame, int]:
        """Return a lookup from each multiline-record line to `first_line`, and its row count."""
        toggle_rank = "toggles_before + row_number() OVER (PARTITION BY file, start ORDER BY toggle)"
        toggles = (
            self._notes.filter("toggle IS NOT NULL")
            .join(self._splits, ["file", "start"])
            .selectExpr(
                "file",
                "opens",
                "closes",
                "base + shift + toggle AS line",
                f"{toggle_rank} AS nth",
            )
        )
        line_ranges = aggregate(
            toggles,
            ["file", "(nth + 1) div 2 AS stretch"],
            first_line="min(line)",
            last_line="max(line)",
            is_cell="count(*) = 2 AND bool_and(if(nth % 2 = 1, opens, closes))",
        )
        line_ranges, (line_count, invalid_count) = stage_with_metrics(
            line_ranges, "sum(last_line - first_line + 1)", "count_if(NOT is_cell)"
        )
        if invalid_count:
            first_invalid = (
                line_ranges.filter("NOT is_cell").orderBy("first_line").first()
            )
            line_number = first_invalid.first_line % 2**LINE_BITS
            raise IntegrityError(
                f"{first_invalid.file} has an unclosed or stray quote in line {line_number}"
            )
        row_id_expr = f"explode(sequence(first_line, last_line)) AS {ROW_ID}"
        return line_ranges.selectExpr(row_id_expr, "first_line"), line_count


def with_file_order(scan: DataFrame) -> DataFrame:
    """Add `row_id` to a scan of unsplit files, ordered by file name and then row position.

    Spark packs files into partitions by size, so its row counter alone does not follow name order.
    ID order is stable across runs but the values are not; stage the result to keep them fixed.
    """
    return (
        scan.selectExpr("*", "input_file_name() AS file", f"{_COUNTER} AS counter")
        .join(_numbered_files(scan), "file", "left")
        .selectExpr(f"base + counter AS {ROW_ID}", *scan.columns)
    )


def _pin_split_sizes(spark: SparkSession) -> None:
    """Keep split boundaries identical in both passes, even if the executor count changes."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, spark.sparkContext.defaultParallelism)


def _extract_split_markers(lines: DataFrame) -> DataFrame:
    """Return one row per `toggle`, with `opens` and `closes` flags, plus one row per split."""
    line, quote = col("line"), lit('"')
    has_odd_quotes = line.contains('"') & (regexp_count(line, quote) % 2 == 1)
    with_closing_quote = concat(csv_text.strip_byte_order_mark(line), quote)
    with_opening_quote = concat(quote, line, lit("\n"))
    flagged_lines = lines.withColumn(
        "toggle", when(has_odd_quotes, col("counter"))
    ).withColumns(
        {
            "opens": isnotnull("toggle") & csv_text.is_well_formed(with_closing_quote),
            "closes": isnotnull("toggle") & csv_text.is_well_formed(with_opening_quote),
            "hash": xxhash64(line),
        }
    )
    return aggregate(
        flagged_lines,
        ["file", "start", "toggle", "opens", "closes"],
        first="min(counter)",
        last="max(counter)",
        first_text=f"min(if({_IS_BLANK}, NULL, counter))",
        first_hash=f"min_by(hash, if({_IS_BLANK}, NULL, counter))",
        **{name: f"sum({term}) % {_PRIME}" for name, term in _DIGEST_TERMS.items()},
    )


def _splits(notes: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each split's counter-to-line offset (`shift`), prior toggle count and header ID."""
    splits = aggregate(
        notes.repartition("file"),
        ["file", "start"],
        first="min(first)",
        last="max(last)",
        first_text="min(first_text)",
        first_hash="min_by(first_hash, first_text)",
        toggles="count(toggle)",
        **{name: f"sum({name}) % {_PRIME}" for name in _DIGEST_TERMS},
    ).selectExpr(
        "*",
        f"sum(last - first + 1) {_FILE_RUNNING_WINDOW} - last AS shift",
        f"sum(toggles) {_FILE_RUNNING_WINDOW} - toggles AS toggles_before",
    )
    no_header_sentinel = 2**LINE_BITS - 1
    return splits.join(files, "file").selectExpr(
        "*",
        f"base + coalesce(min(first_text + shift) OVER (PARTITION BY file), {no_header_sentinel}) AS header",
        "min_by(first_hash, first_text + shift) OVER (PARTITION BY file) AS header_hash",
        "toggles > 0 OR toggles_before % 2 = 1 AS has_breaks",
    )


def _numbered_files(scan: DataFrame) -> DataFrame:
    """Return each input `file` that Spark lists for a scan, with its `base` row ID."""
    files = sorted(scan.inputFiles(), key=unquote)
    base_ids = pa.array(
        [file_index << LINE_BITS for file_index in range(len(files))], pa.int64()
    )
    table = pa.table({"file": pa.array(files, pa.string()), "base": base_ids})
    return _broadcast_if_small(scan.sparkSession.createDataFrame(table), len(files))


def _broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    return broadcast(rows) if count <= _BROADCAST_ROWS else rows
