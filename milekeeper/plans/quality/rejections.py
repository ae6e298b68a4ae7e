"""Raw rows rejected during cleaning, with their original values and a `reason` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from milekeeper.operators.duplicates import flag_duplicates
from milekeeper.operators.joins import flag_orphans
from milekeeper.plans.cleaning.activity import (
    activity_records,
    parse_activity,
    missing_key_reason,
)
from milekeeper.plans.cleaning.calendar import calendar_records
from milekeeper.plans.cleaning.dictionary import dictionary_records
from milekeeper.plans.cleaning.members import (
    ENROLLMENT,
    is_complete,
    parse_members,
    incomplete_reason,
)
from milekeeper.schema import CALENDAR, DICTIONARY, LOYALTY, MEMBER, ROW_ID

_RAW_RECORD = "as_sent"


def rejected_members(raw_df: DataFrame) -> DataFrame:
    """Return member records that are incomplete or a `duplicate` of an earlier complete record."""
    records = flag_duplicates(
        _parse_required_member_columns(raw_df), [MEMBER], ROW_ID, among=is_complete()
    )
    return _select_rejected(
        records, incomplete_reason().when(col("is_repeat"), "duplicate")
    )


def incomplete_members(raw_df: DataFrame) -> DataFrame:
    """Return incomplete member records, which are rejected regardless of any other rows."""
    return _select_rejected(_parse_required_member_columns(raw_df), incomplete_reason())


def rejected_activity(raw_df: DataFrame, members: DataFrame) -> DataFrame:
    """Return rows missing a member key or date, and `orphan` rows with no matching member."""
    records = activity_records(_with_raw_record(raw_df), _RAW_RECORD)
    flagged_df = flag_orphans(
        records, members, MEMBER, row_keys=parse_activity(raw_df.select(MEMBER))
    )
    return _select_rejected(
        flagged_df, missing_key_reason().when(col("is_orphan"), "orphan")
    )


def rejected_calendar(raw_df: DataFrame) -> DataFrame:
    """Return rows whose date is missing, unparseable or a `duplicate` of an earlier row's."""
    flagged_df = flag_duplicates(calendar_records(raw_df), CALENDAR.key, ROW_ID)
    reason = when(isnull("date"), "invalid_date").when(col("is_repeat"), "duplicate")
    return raw_df.join(
        flagged_df.select(ROW_ID, reason.alias("reason")).dropna(), ROW_ID
    )


def rejected_dictionary(raw_df: DataFrame) -> DataFrame:
    """Return rows that are a `duplicate` of an earlier row after forward-filling table names."""
    flagged_df = flag_duplicates(dictionary_records(raw_df), DICTIONARY.columns, ROW_ID)
    return raw_df.join(
        flagged_df.filter("is_repeat").selectExpr(ROW_ID, "'duplicate' AS reason"),
        ROW_ID,
    )


def _parse_required_member_columns(raw_df: DataFrame) -> DataFrame:
    projected_df = _with_raw_record(raw_df).selectExpr(
        ROW_ID, _RAW_RECORD, MEMBER, *LOYALTY.texts, *ENROLLMENT
    )
    return parse_members(projected_df)


def _with_raw_record(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr("*", f"struct(*) AS {_RAW_RECORD}")


def _select_rejected(records: DataFrame, reason: Column) -> DataFrame:
    return records.select(f"{_RAW_RECORD}.*", reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
