"""Parse and clean member records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, when

from milekeeper.functions import cells
from milekeeper.operators.conversion import (
    apply_cell_rules,
    null_negatives,
    repair_date_order,
    round_amounts,
)
from milekeeper.operators.duplicates import keep_first
from milekeeper.operators.imputation import impute_by_medians
from milekeeper.schema import LOYALTY, MEMBER, MEMBER_FEED, ROW_ID
from milekeeper.sources.tables import require_columns

AMOUNTS = ("salary", "clv")
SALARY_TIERS = ("education", "loyalty_card")
ENROLLMENT = ("enrollment_year", "enrollment_month")
CANCELLATION = ("cancellation_year", "cancellation_month")

# A record missing any of these cannot be repaired. Amounts and the cancellation date are nullable.
REQUIRED_COLUMNS = (MEMBER, "enrollment_date", *LOYALTY.texts)

_DATES = {"enrollment_date": ENROLLMENT, "cancellation_date": CANCELLATION}
_RULES = {
    **dict.fromkeys((MEMBER, *ENROLLMENT, *CANCELLATION), cells.whole_number),
    **dict.fromkeys(LOYALTY.texts, cells.text),
    **dict.fromkeys(AMOUNTS, cells.number),
}


def parse_members(raw: DataFrame) -> DataFrame:
    """Parse the member columns that are present, combining each year/month pair into a date.

    No rows are repaired or dropped. Select only the needed columns first to avoid extra parsing.
    """
    parsed = apply_cell_rules(raw, _RULES)
    date_parts = {
        name: pair for name, pair in _DATES.items() if set(pair) <= set(raw.columns)
    }
    date_cols = {name: cells.month_start(*pair) for name, pair in date_parts.items()}
    return parsed.withColumns(date_cols).drop(*ENROLLMENT, *CANCELLATION)


def member_records(raw: DataFrame) -> DataFrame:
    """Parse all raw member records, keeping `row_id`."""
    require_columns(raw, MEMBER_FEED.types, "the member feed")
    return parse_members(raw.selectExpr(*MEMBER_FEED.types)).selectExpr(
        ROW_ID, *LOYALTY.columns
    )


def is_complete() -> Column:
    """Return a predicate that is true when all `REQUIRED_COLUMNS` of a parsed row are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def incomplete_reason() -> Column:
    """Return the rejection reason for the first missing required value, or null if complete."""
    return (
        when(col(MEMBER).isNull(), "missing_key")
        .when(col("enrollment_date").isNull(), "invalid_date")
        .when(~is_complete(), "missing_field")
    )


def repair_members(records: DataFrame) -> DataFrame:
    """Null out negative amounts and cancellation dates that precede the enrollment date."""
    records = null_negatives(records, AMOUNTS)
    return repair_date_order(records, "enrollment_date", "cancellation_date")


def known_salaries(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each record's salary (null if invalid), imputation group columns and `extra_cols`."""
    return null_negatives(
        parse_members(raw.select(*extra_cols, *SALARY_TIERS, "salary")), ["salary"]
    )


def clean_members(raw: DataFrame) -> DataFrame:
    """Return each member's first complete record, repaired and with missing salaries imputed.

    Salary medians are computed over all raw records, including duplicate and incomplete ones.
    """
    deduplicated = keep_first(
        member_records(raw).filter(is_complete()), [MEMBER], ROW_ID
    )
    imputed = impute_by_medians(
        repair_members(deduplicated), "salary", SALARY_TIERS, known_salaries(raw)
    )
    return round_amounts(imputed, LOYALTY.amounts).selectExpr(*LOYALTY.columns)


def member_keys(raw: DataFrame) -> DataFrame:
    """Return distinct member keys, with `is_complete` true if the key has any complete record."""
    parsed = parse_members(raw.selectExpr(MEMBER, *LOYALTY.texts, *ENROLLMENT))
    return parsed.groupBy(MEMBER).agg(bool_or(is_complete()).alias("is_complete"))


def clean_member_keys(raw: DataFrame) -> DataFrame:
    """Return the keys of `clean_members` without the cost of imputation and record selection."""
    return member_keys(raw).filter("is_complete").select(MEMBER)
