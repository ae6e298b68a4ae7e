"""Parse and clean monthly flight activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from milekeeper.functions import cells
from milekeeper.functions.amounts import short_name
from milekeeper.operators.conversion import (
    apply_cell_rules,
    add_pushdown_barrier,
    null_negatives,
    round_amounts,
)
from milekeeper.operators.duplicates import collapse_to_grain
from milekeeper.operators.grouping import planning_sample
from milekeeper.operators.sizes import shuffle_hash_if_large
from milekeeper.schema import ACTIVITY, ACTIVITY_FEED, MEASURES, MEMBER, ROW_ID
from milekeeper.sources.tables import require_columns

PERIOD = ("activity_year", "activity_month")
SHORT_MEASURES = tuple(map(short_name, MEASURES))
IS_KEYED = f"{MEMBER} IS NOT NULL AND activity_date IS NOT NULL"

_RULES = {
    **dict.fromkeys((MEMBER, *PERIOD), cells.whole_number),
    **dict.fromkeys(MEASURES, cells.number),
}


def parse_activity(raw: DataFrame) -> DataFrame:
    """Parse the activity columns that are present, combining year and month into `activity_date`.

    No rows are repaired or dropped. Select only the needed columns first to avoid extra parsing.
    """
    parsed = apply_cell_rules(raw, _RULES)
    if not set(PERIOD) <= set(raw.columns):
        return parsed
    return parsed.withColumn("activity_date", cells.month_start(*PERIOD)).drop(*PERIOD)


def activity_records(raw: DataFrame, *columns: str) -> DataFrame:
    """Return each row's parsed member key and date plus `columns`, with any measures parsed."""
    required_cols = [MEMBER, *PERIOD, *columns]
    require_columns(raw, required_cols, "the activity feed")
    return parse_activity(raw.selectExpr(*required_cols)).selectExpr(
        *ACTIVITY.key, *columns
    )


def keyed_activity(raw: DataFrame, *columns: str) -> DataFrame:
    """Return `activity_records` with a non-null key and date, setting negative measures to null."""
    records = activity_records(raw, *columns).filter(IS_KEYED)
    return null_negatives(records, [name for name in columns if name in MEASURES])


def sample_activity_keys(raw: DataFrame) -> DataFrame:
    """Return the keys and dates of a `planning_sample`, parsing only the sampled rows."""
    return keyed_activity(planning_sample(raw))


def with_short_measures(raw: DataFrame) -> DataFrame:
    """Parse short, unsigned measure values and move them to the `SHORT_MEASURES` columns.

    This fast path lets jobs that sum the measures skip the wide decimal cast for most values.
    Signed, long and irregular values stay in their original columns for the full parser.
    """
    require_columns(raw, ACTIVITY_FEED.columns, "the activity feed")
    short_cols = dict(zip(MEASURES, SHORT_MEASURES))
    with_copies = raw.selectExpr(
        *ACTIVITY_FEED.columns, *[f"{m} AS {s}" for m, s in short_cols.items()]
    )
    parsed = apply_cell_rules(
        with_copies, dict.fromkeys(SHORT_MEASURES, cells.short_number)
    )
    return parsed.withColumns(
        {m: when(isnull(s), col(m)) for m, s in short_cols.items()}
    )


def keep_negative_candidates(raw: DataFrame) -> DataFrame:
    """Set raw measure values to null unless they contain a minus sign.

    This lets jobs that only count negative measures skip parsing most values.
    """
    return raw.withColumns(
        {m: expr(f"if(contains({m}, '-'), {m}, NULL)") for m in MEASURES}
    )


def missing_key_reason() -> Column:
    """Return the rejection reason for a parsed row missing its key or date, otherwise null."""
    missing_key = when(col(MEMBER).isNull(), "missing_key")
    return missing_key.when(col("activity_date").isNull(), "invalid_date")


def typed_activity(raw: DataFrame) -> DataFrame:
    """Parse each raw row, counting its negative and unparseable measures and nulling them."""
    raw_measures = [f"{name} AS sent_{name}" for name in MEASURES]
    parsed = parse_activity(
        raw.selectExpr(ROW_ID, *ACTIVITY_FEED.columns, *raw_measures)
    )
    negative = [col(name) < 0 for name in MEASURES]
    unparseable = [
        isnull(name) & isnotnull(cells.text(f"sent_{name}")) for name in MEASURES
    ]
    with_counts = add_pushdown_barrier(parsed).select(
        ROW_ID,
        *ACTIVITY.columns,
        _count_true(negative).alias("negative_measures"),
        _count_true(unparseable).alias("unreadable_measures"),
    )
    return null_negatives(with_counts, MEASURES)


def aggregate_member_months(raw: DataFrame) -> DataFrame:
    """Compute exact, unrounded totals per member key and month, including orphan keys."""
    records = keyed_activity(with_short_measures(raw), *MEASURES, *SHORT_MEASURES)
    return collapse_to_grain(
        records, ACTIVITY.key, MEASURES, sample=sample_activity_keys(raw)
    )


def round_measures(totals: DataFrame) -> DataFrame:
    """Round flights, distance and redeemed points to integers, and the rest to two decimals."""
    return round_amounts(totals, ACTIVITY.amounts)


def clean_activity(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Return one parsed row per known member and month, with duplicates summed and then rounded.

    Aggregating before the member join avoids skew: an account with one row per booking is reduced
    to one row per month first.
    """
    return round_measures(aggregate_member_months(raw)).join(
        shuffle_hash_if_large(members.select(MEMBER)), MEMBER
    )


def _count_true(conditions: list[Column]) -> Column:
    return sum(when(condition, 1).otherwise(0) for condition in conditions)
