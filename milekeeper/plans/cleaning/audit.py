"""The twenty data quality counters reported when cleaning an extract.

A row may fail several checks, and some rows are dropped without a matching check, so the counters
do not sum to the number of dropped rows. `plans.quality.rejections` accounts for every dropped row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from milekeeper.functions import cells
from milekeeper.functions.amounts import total
from milekeeper.operators.conversion import null_negatives
from milekeeper.operators.duplicates import collapse_to_grain
from milekeeper.operators.grouping import planning_sample
from milekeeper.operators.reshape import aggregate_to_long, union_with_label
from milekeeper.operators.sizes import shuffle_hash_if_large
from milekeeper.plans.cleaning.activity import (
    IS_KEYED,
    SHORT_MEASURES,
    activity_records,
    round_measures,
    with_short_measures,
)
from milekeeper.plans.cleaning.members import (
    AMOUNTS,
    CANCELLATION,
    ENROLLMENT,
    parse_members,
)
from milekeeper.schema import ACTIVITY, CALENDAR, LOYALTY, MEASURES, MEMBER

AUDIT = "cleaning_audit"

_MEMBER_CHECKS = {
    "missing_loyalty_number_rows": f"{MEMBER} IS NULL",
    "negative_salary_values": "salary < 0",
    "negative_clv_values": "clv < 0",
    "invalid_enrollment_dates": "enrollment_date IS NULL",
    "invalid_cancellation_dates": "has_cancellation_year AND cancellation_date IS NULL",
    "salary_values_imputed": "salary IS NULL OR salary < 0",
    "cancellation_before_enrollment_rows": "cancellation_date < enrollment_date",
}
_NEGATIVE_CHECKS = {f"negative_{name}_values": f"{name} < 0" for name in MEASURES}


def aggregate_raw_activity(
    raw: DataFrame, members: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Aggregate raw activity to one row per member key and month, including null keys and dates.

    The result contains the rounded totals, the audit counts and `is_member`, so the clean table
    and its audit can share one scan of the largest input. Pass `sample` to supply a
    `planning_sample` of the raw rows from a cheaper plan.
    """
    negative_flags = {
        check: F.expr(condition) for check, condition in _NEGATIVE_CHECKS.items()
    }
    records = activity_records(with_short_measures(raw), *MEASURES, *SHORT_MEASURES)
    totals = collapse_to_grain(
        null_negatives(records.withColumns(negative_flags), MEASURES),
        ACTIVITY.key,
        MEASURES,
        [
            count("*").alias("copies"),
            *[count_if(check).alias(check) for check in negative_flags],
        ],
        activity_records(planning_sample(raw) if sample is None else sample),
    )
    member_lookup = shuffle_hash_if_large(
        members.select(MEMBER, lit(True).alias("is_member"))
    )
    return (
        round_measures(totals)
        .join(member_lookup, MEMBER, "left")
        .fillna({"is_member": False})
    )


def cleaning_audit(
    raw_members: DataFrame, activity_totals: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build the audit from raw members, `aggregate_raw_activity` and `calendar_records`."""
    audits = {
        LOYALTY.name: _member_audit(raw_members),
        ACTIVITY.name: _activity_audit(activity_totals),
        CALENDAR.name: _calendar_audit(calendar),
    }
    return union_with_label(audits, "table_name")


def _member_audit(raw: DataFrame) -> DataFrame:
    has_year = (
        cells.number("cancellation_year").isNotNull().alias("has_cancellation_year")
    )
    key_counts = (
        parse_members(
            raw.select(MEMBER, *AMOUNTS, *ENROLLMENT, *CANCELLATION, has_year)
        )
        .groupBy(MEMBER)
        .agg(count("*").alias("copies"), *_count_if_columns(_MEMBER_CHECKS))
    )
    checks = {"duplicate_loyalty_number_rows_before": total("copies - 1")}
    return aggregate_to_long(
        key_counts, checks | {c: total(c) for c in _MEMBER_CHECKS}, "check", "count"
    )


def _activity_audit(activity_totals: DataFrame) -> DataFrame:
    checks = {
        "invalid_activity_dates": "if(activity_date IS NULL, copies, 0)",
        **{check: check for check in _NEGATIVE_CHECKS},
        "orphan_loyalty_number_rows": f"if({IS_KEYED} AND NOT is_member, copies, 0)",
        "duplicate_customer_month_rows_aggregated": f"if({IS_KEYED} AND is_member, copies - 1, 0)",
    }
    return aggregate_to_long(
        activity_totals,
        {c: total(expr) for c, expr in checks.items()},
        "check",
        "count",
    )


def _calendar_audit(calendar: DataFrame) -> DataFrame:
    checks = {f"invalid_{name}": count_if(isnull(name)) for name in CALENDAR.columns}
    return aggregate_to_long(calendar, checks, "check", "count")


def _count_if_columns(conditions: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
