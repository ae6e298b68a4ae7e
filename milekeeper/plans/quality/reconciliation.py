"""Reconciliation of raw activity against the cleaned table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct, when

from milekeeper.functions.amounts import (
    EXACT_TOTAL_TYPE,
    WIDE_DECIMAL_TYPE,
    round_half_even,
    total,
)
from milekeeper.operators.reshape import aggregate, aggregate_to_long
from milekeeper.plans.cleaning.activity import (
    IS_KEYED,
    activity_records,
    keyed_activity,
)
from milekeeper.plans.cleaning.members import member_keys
from milekeeper.schema import ACTIVITY, MEASURES, MEMBER

_IS_KEPT = f"{IS_KEYED} AND is_complete IS TRUE"
_IS_ORPHAN = f"{IS_KEYED} AND is_complete IS NOT TRUE"


def find_orphans(raw_members: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """Summarise orphaned activity by member key, marking each member as dropped or unknown."""
    reason = when(isnull("is_complete"), "unknown_member").otherwise("member_dropped")
    return (
        keyed_activity(raw_activity)
        .groupBy(MEMBER)
        .agg(
            count("*").alias("row_count"),
            F.min("activity_date").alias("first_month"),
            F.max("activity_date").alias("last_month"),
        )
        .join(member_keys(raw_members), MEMBER, "left")
        .filter("is_complete IS NOT TRUE")
        .select(
            MEMBER, reason.alias("reason"), "row_count", "first_month", "last_month"
        )
    )


def reconcile_activity(raw_members: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """Compute control totals per measure, where raw must equal negative + unkeyed + orphan + kept.

    The raw total is summed independently in the same pass, so an unclassified value shows up as a
    mismatch. `clean_total` is `kept_total` with each member-month rounded.
    """
    sum_exprs = {}
    for name in MEASURES:
        sum_exprs[f"raw_{name}"] = f"try_sum({name})"
        sum_exprs[f"negative_{name}"] = f"try_sum(if({name} < 0, {name}, NULL))"
        sum_exprs[name] = f"try_sum(if({name} >= 0, {name}, NULL))"
    rounded_cols = {
        f"clean_{f.name}": round_half_even(f.name, f.scale, f.clean_type)
        for f in ACTIVITY.amounts
    }
    member_months = (
        aggregate(activity_records(raw_activity, *MEASURES), ACTIVITY.key, **sum_exprs)
        .join(member_keys(raw_members), MEMBER, "left")
        .withColumns(rounded_cols)
    )
    return _control_totals(
        member_months,
        raw_total="raw_{m}",
        negative_total="negative_{m}",
        unkeyed_total=f"if({IS_KEYED}, NULL, {{m}})",
        orphan_total=f"if({_IS_ORPHAN}, {{m}}, NULL)",
        kept_total=f"if({_IS_KEPT}, {{m}}, NULL)",
        clean_total=f"if({_IS_KEPT}, cast(clean_{{m}} AS {WIDE_DECIMAL_TYPE}), NULL)",
    )


def _control_totals(df: DataFrame, **templates: str) -> DataFrame:
    """Return one row per measure with the sum of each SQL template, where `{m}` is the measure."""

    def build_totals(measure: str) -> Column:
        total_cols = [
            total(sql.format(m=measure), EXACT_TOTAL_TYPE).alias(name)
            for name, sql in templates.items()
        ]
        return struct(*total_cols)

    totals = aggregate_to_long(
        df,
        {measure: build_totals(measure) for measure in MEASURES},
        "measure",
        "totals",
    )
    return totals.select("measure", "totals.*")
