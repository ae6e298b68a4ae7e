"""Entry points for cleaning jobs and individual steps on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, round_half_even, total
from milekeeper.operators import conversion
from milekeeper.operators.duplicates import keep_first
from milekeeper.operators.imputation import impute_by_medians
from milekeeper.operators.joins import flag_orphans
from milekeeper.operators.reshape import union_with_label
from milekeeper.plans.cleaning import activity, audit, calendar, dictionary, members
from milekeeper.schema import (
    ACTIVITY,
    CALENDAR,
    DICTIONARY,
    LOYALTY,
    MEASURES,
    MEMBER,
    ROW_ID,
)
from milekeeper.sources.store import output_store
from milekeeper.sources.tables import read_table, read_tables


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one parsed, repaired row per member, with missing salaries imputed."""
    return members.clean_members(read_table(spark, data_dir, "raw_members"))


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one parsed row per valid member and month, with duplicate rows summed."""
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    return activity.clean_activity(raw_activity, members.clean_member_keys(raw_members))


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one parsed calendar row per date."""
    return calendar.clean_calendar(read_table(spark, data_dir, "raw_calendar"))


def clean_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary with table names forward-filled and duplicates removed."""
    return dictionary.clean_dictionary(read_table(spark, data_dir, "raw_dictionary"))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the twenty data quality counters and publish them as a single CSV file."""
    raw_members, raw_activity, raw_calendar = read_tables(
        spark, data_dir, "raw_members", "raw_activity", "raw_calendar"
    )
    negative_candidates = activity.keep_negative_candidates(raw_activity)
    activity_totals = audit.aggregate_raw_activity(
        negative_candidates, members.clean_member_keys(raw_members)
    )
    audit_counts = audit.cleaning_audit(
        raw_members, activity_totals, calendar.calendar_records(raw_calendar)
    )
    store = output_store(spark, output)
    store.write_csv(audit.AUDIT, audit_counts.coalesce(1))
    store.publish()
    return store.read(audit.AUDIT)


def clean_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean table's row count from its keys alone, as a dry run of the cleaning."""
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    keys = members.clean_member_keys(raw_members)
    tables = {
        LOYALTY.name: keys,
        ACTIVITY.name: activity.keyed_activity(raw_activity)
        .distinct()
        .join(keys, MEMBER),
        CALENDAR.name: clean_calendar(spark, data_dir),
        DICTIONARY.name: clean_dictionary(spark, data_dir),
    }
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the strings in raw member records and replace missing-value tokens with null."""
    return conversion.clean_strings(read_table(spark, data_dir, "raw_members"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw member record's key, salary and CLV as exact numbers, or null if invalid."""
    raw = read_table(spark, data_dir, "raw_members")
    return members.parse_members(raw.select(ROW_ID, MEMBER, *members.AMOUNTS))


def null_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of `coerce_numeric` with negative amounts set to null."""
    return conversion.null_negatives(coerce_numeric(spark, data_dir), members.AMOUNTS)


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the year/month pairs of raw members to month start dates, or null if invalid."""
    raw = read_table(spark, data_dir, "raw_members")
    return members.parse_members(
        raw.select(ROW_ID, *members.ENROLLMENT, *members.CANCELLATION)
    )


def repair_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of `month_start` with cancellation dates before enrollment set to null."""
    dates = month_start(spark, data_dir)
    return conversion.repair_date_order(dates, "enrollment_date", "cancellation_date")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed member records that are missing the key, enrollment date or any text field."""
    records = members.member_records(read_table(spark, data_dir, "raw_members"))
    return records.filter(members.is_complete())


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate members, keeping the first complete record without repairing it."""
    return keep_first(drop_incomplete(spark, data_dir), [MEMBER], ROW_ID)


def impute_median_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw member record's salary after imputation and which median, if any, it used."""
    raw = read_table(spark, data_dir, "raw_members")
    imputed = impute_by_medians(
        members.known_salaries(raw, ROW_ID), "salary", members.SALARY_TIERS
    )
    salary = round_half_even("salary", 2, WIDE_DECIMAL_TYPE).alias("salary")
    return imputed.select(ROW_ID, salary, "salary_source")


def typed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw activity row and count its negative and unparseable measures."""
    return activity.typed_activity(read_table(spark, data_dir, "raw_activity"))


def drop_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed activity rows that match a valid member, before aggregation."""
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    flagged = flag_orphans(
        activity.keyed_activity(raw_activity, ROW_ID, *MEASURES),
        members.clean_member_keys(raw_members),
        MEMBER,
        row_keys=activity.parse_activity(raw_activity.select(MEMBER)),
    )
    return flagged.filter("NOT is_orphan").select(ROW_ID, *ACTIVITY.columns)


def collapse_to_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, unrounded activity totals per member key and month, including orphan keys."""
    return activity.aggregate_member_months(read_table(spark, data_dir, "raw_activity"))


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the `collapse_to_grain` totals half to even, to each measure's stored scale."""
    return activity.round_measures(collapse_to_grain(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and duplicate rows in the raw member and activity tables.

    Null keys are treated as equal.
    """
    raw_members, raw_activity = read_tables(
        spark, data_dir, "raw_members", "raw_activity"
    )
    keys = {
        LOYALTY.name: members.parse_members(raw_members.select(MEMBER)),
        ACTIVITY.name: activity.activity_records(raw_activity),
    }
    aggs = [
        total("count").alias("row_count"),
        count("*").alias("distinct_keys"),
        total("count - 1").alias("surplus_rows"),
    ]
    counts = {
        name: df.groupBy(*df.columns).count().agg(*aggs) for name, df in keys.items()
    }
    return union_with_label(counts, "table_name")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw dictionary rows with text cleaned and table names forward-filled."""
    return dictionary.dictionary_records(read_table(spark, data_dir, "raw_dictionary"))
