"""Clean the data dictionary, where only the first row for each table has the table name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milekeeper.functions import cells
from milekeeper.operators.fill import forward_fill
from milekeeper.schema import DICTIONARY, DICTIONARY_FEED, ROW_ID
from milekeeper.sources.tables import require_columns


def dictionary_records(raw: DataFrame) -> DataFrame:
    """Clean the text columns and forward-fill table names in `row_id` order."""
    require_columns(raw, DICTIONARY_FEED.types, "the dictionary feed")
    text_cols = [
        cells.text(source).alias(name)
        for source, name in zip(DICTIONARY_FEED.columns, DICTIONARY.columns)
    ]
    return forward_fill(raw.select(ROW_ID, *text_cols), "table_name", ROW_ID)


def distinct_entries(raw: DataFrame) -> DataFrame:
    """Deduplicate entries by exact match, keeping the `row_id` of the first occurrence."""
    return (
        dictionary_records(raw)
        .groupBy(*DICTIONARY.columns)
        .agg(F.min(ROW_ID).alias(ROW_ID))
    )


def clean_dictionary(raw: DataFrame) -> DataFrame:
    """Return distinct entries after forward-filling. A field with two descriptions keeps both."""
    return distinct_entries(raw).drop(ROW_ID)
