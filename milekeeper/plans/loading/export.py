"""Clean the four raw CSV inputs and export four load-ready CSV tables plus an audit."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from milekeeper.functions.cells import ISO_DATE_FORMAT
from milekeeper.operators.constraints import require_parents
from milekeeper.plans.cleaning.activity import IS_KEYED
from milekeeper.plans.cleaning.audit import (
    AUDIT,
    aggregate_raw_activity,
    cleaning_audit,
)
from milekeeper.plans.cleaning.calendar import calendar_records, clean_calendar
from milekeeper.plans.cleaning.dictionary import distinct_entries
from milekeeper.plans.cleaning.members import clean_member_keys, clean_members
from milekeeper.schema import (
    ACTIVITY,
    ACTIVITY_FEED,
    CALENDAR,
    CALENDAR_FEED,
    DICTIONARY,
    FEEDS,
    LOYALTY,
    MEMBER,
    ROW_ID,
    Feed,
)
from milekeeper.session import run_concurrently
from milekeeper.sources.csv import locate_feeds, read_feed
from milekeeper.sources.lines import CsvFiles
from milekeeper.sources.scratch import stage, temporary_staging
from milekeeper.sources.store import Store


def clean_and_export(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    date_pattern: str = ISO_DATE_FORMAT,
    extra_calendar_columns: bool = False,
) -> DataFrame:
    """Clean and publish the extract in `input_folder`, and return each table's row count.

    The five outputs go to `<output_folder>/<table>` and replace existing ones only after all are
    written. Additional calendar columns are passed through if `extra_calendar_columns` is set.
    """
    with temporary_staging(spark):
        extract = open_extract(spark, input_folder)
        store = Store(spark, output_folder)
        raw_tables = read_extract(extract, extra_calendar_columns)
        row_counts = export_extract(
            store, raw_tables, date_pattern, sample=activity_sample(extract)
        )

    count_map = create_map(
        *[lit(value) for pair in row_counts.items() for value in pair]
    )
    count_map = count_map.cast("map<string, bigint>")
    return spark.range(1).select(explode(count_map).alias("table_name", "row_count"))


def export_extract(
    store: Store,
    raw_tables: Sequence[DataFrame],
    date_pattern: str,
    source: str | None = None,
    sample: DataFrame | None = None,
) -> dict[str, int]:
    """Clean the four raw tables and publish them. `source` identifies the input for later runs."""
    outputs = clean_extract(*raw_tables, date_pattern, sample)
    counts = run_concurrently(
        store.spark, *[partial(store.write_csv, *item) for item in outputs.items()]
    )
    row_counts = {name: count for name, count in zip(outputs, counts) if name != AUDIT}
    store.publish(source=source, row_counts=row_counts)
    return row_counts


def open_extract(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> dict[Feed, CsvFiles]:
    """Locate and open each feed's raw CSV files in a folder."""
    open_tasks = [
        partial(CsvFiles, spark, path) for path in locate_feeds(spark, folder, feeds)
    ]
    return dict(zip(feeds, run_concurrently(spark, *open_tasks)))


def read_extract(
    extract: dict[Feed, CsvFiles], extra_calendar_columns: bool = False
) -> list[DataFrame]:
    """Read an extract's raw tables. Activity rows are not numbered, as their order is irrelevant."""

    def read_raw_table(feed: Feed) -> DataFrame:
        keep_extra = extra_calendar_columns and feed is CALENDAR_FEED
        return read_feed(extract[feed], feed, feed is not ACTIVITY_FEED, keep_extra)

    spark = next(iter(extract.values())).spark
    return run_concurrently(spark, *[partial(read_raw_table, feed) for feed in extract])


def activity_sample(extract: dict[Feed, CsvFiles]) -> DataFrame:
    """Return a sample of the raw activity, used to partition the full aggregation."""
    return read_feed(extract[ACTIVITY_FEED], ACTIVITY_FEED, ordered=False, sampled=True)


def clean_extract(
    raw_members: DataFrame,
    raw_activity: DataFrame,
    raw_calendar: DataFrame,
    raw_dictionary: DataFrame,
    date_pattern: str = ISO_DATE_FORMAT,
    sample: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the four cleaned tables and the audit by name, scanning the raw activity once.

    `sample` is passed to `aggregate_raw_activity`.
    Raises `IntegrityError` if any cleaned activity row has no matching member.
    """
    members, activity_totals = run_concurrently(
        raw_members.sparkSession,
        lambda: stage(clean_members(raw_members)),
        lambda: stage(
            aggregate_raw_activity(raw_activity, clean_member_keys(raw_members), sample)
        ),
    )
    activity = activity_totals.filter(f"{IS_KEYED} AND is_member").select(
        *ACTIVITY.columns
    )
    require_parents(activity, members, MEMBER)

    audit = cleaning_audit(
        raw_members, activity_totals, calendar_records(raw_calendar, date_pattern)
    )
    extra_columns = [
        name for name in raw_calendar.columns if name not in CALENDAR_FEED.types
    ]
    return {
        LOYALTY.name: members,
        ACTIVITY.name: activity,
        CALENDAR.name: clean_calendar(raw_calendar, date_pattern, extra_columns),
        # Preserve input order, because the load keeps the first of two conflicting entries.
        DICTIONARY.name: distinct_entries(raw_dictionary).orderBy(ROW_ID).drop(ROW_ID),
        AUDIT: audit.coalesce(1),
    }
