"""Parse and clean the calendar table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milekeeper.functions import cells
from milekeeper.operators.conversion import add_pushdown_barrier
from milekeeper.operators.duplicates import keep_first
from milekeeper.schema import CALENDAR, CALENDAR_FEED, ROW_ID
from milekeeper.sources.tables import require_columns


def calendar_records(
    raw: DataFrame, pattern: str = cells.ISO_DATE_FORMAT, extra: Sequence[str] = ()
) -> DataFrame:
    """Parse the four date columns and clean any `extra` text columns. Invalid dates become null."""
    require_columns(raw, CALENDAR_FEED.types, "the calendar feed")
    date_cols = [
        cells.date(source, pattern).alias(name)
        for source, name in zip(CALENDAR_FEED.columns, CALENDAR.columns)
    ]
    text_cols = [cells.text(name).alias(name) for name in extra]
    return add_pushdown_barrier(raw.select(ROW_ID, *date_cols, *text_cols))


def clean_calendar(
    raw: DataFrame, pattern: str = cells.ISO_DATE_FORMAT, extra: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per valid date. Period starts are read from the source, never derived."""
    valid_records = calendar_records(raw, pattern, extra).dropna(
        subset=list(CALENDAR.key)
    )
    return keep_first(valid_records, CALENDAR.key, ROW_ID).drop(ROW_ID)
