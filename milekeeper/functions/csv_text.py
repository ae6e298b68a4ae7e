"""Parse entire CSV files stored in a string column.

Parsing is strict. Cells are comma-delimited and records end with LF or CRLF. A double-quoted cell
may contain commas, line breaks and doubled quotes; backslashes are literal. A leading byte order
mark and empty lines are ignored. Any other quote, or a bare CR outside quotes, is malformed.

`from_csv` is unsuitable because it reads one record per value and silently repairs bad quoting. All
regex quantifiers are possessive, which keeps matching linear and avoids stack overflows on large
files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
_CELL_PATTERN = r'(?>(?:"[^"]*+")++|[^,"\r\n]*+)'
_FILE_PATTERN = rf"\A{_CELL_PATTERN}(?:(?:,|\r?\n){_CELL_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_NAME_SEPARATOR_PATTERN = "[^0-9A-Za-z]+"


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_well_formed(text: Column) -> Column:
    return text.rlike(_FILE_PATTERN)


def records(text: Column) -> Column:
    """Split a well-formed file into an array of raw CSV records, starting with the header."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    unquoted_cells = transform(raw_cells, _unquote_cell)
    return when(record.contains('"'), unquoted_cells).otherwise(split(record, ","))


def cell_count(record: Column) -> Column:
    """Count the cells in a record."""
    without_quoted_text = when(
        record.contains('"'), regexp_replace(record, '"[^"]*+"', "")
    ).otherwise(record)
    return size(split(without_quoted_text, ","))


def standard_name(header: Column) -> Column:
    """Normalise a header to lowercase ASCII snake_case. camelCase is not split."""
    return lower(btrim(regexp_replace(header, _NAME_SEPARATOR_PATTERN, "_"), lit("_")))


def standard_column_name(header: str) -> str:
    """Normalise a schema column name using the same rules as `standard_name`."""
    return "_".join(
        word.lower() for word in re.split(_NAME_SEPARATOR_PATTERN, header) if word
    )


def _unquote_cell(cell: Column) -> Column:
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
