"""Liability for unredeemed points by vintage (the month in which they were earned)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, lit, trunc

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, to_cents
from milekeeper.operators.reshape import aggregate
from milekeeper.schema import MEMBER

_MEMBER_RUNNING_WINDOW = f"OVER (PARTITION BY {MEMBER} ORDER BY month)"
_VINTAGE_RUNNING_WINDOW = "OVER (PARTITION BY earned_month ORDER BY month)"


def points_liability(activity: DataFrame) -> DataFrame:
    """Return outstanding points and their value for each `earned_month` and `closing_month`.

    Redemptions consume a member's oldest points first (FIFO), and a negative balance is offset by
    later earnings. Negative amounts are treated as 0. Points are valued at the cumulative cost per
    redeemed point across all members.

    To avoid a row per member and closing month, only changes to each member's vintage balances are
    emitted. These deltas are aggregated first, and the balances are then forward-filled.
    """
    amounts = activity.select(
        MEMBER,
        trunc("activity_date", "month").alias("month"),
        greatest(to_cents("points_accumulated"), lit(0)).alias("earned"),
        expr("greatest(points_redeemed, 0) * 100L AS redeemed"),
        greatest(to_cents("dollar_cost_points_redeemed"), lit(0)).alias("cost"),
    )
    prices = _cumulative_point_prices(amounts)
    last_month = prices.agg(F.max("closing_month")).scalar()
    balances = aggregate(
        _balance_deltas(amounts),
        ["earned_month", "month"],
        cents="sum(cast(cents AS decimal(18,0)))",
        holders="sum(holders)",
    ).select(
        "earned_month",
        "month",
        expr(
            f"cast(sum(cents) {_VINTAGE_RUNNING_WINDOW} / 100 AS {WIDE_DECIMAL_TYPE}) AS open_points"
        ),
        expr(f"sum(holders) {_VINTAGE_RUNNING_WINDOW} AS holders"),
        expr(f"add_months(lead(month) {_VINTAGE_RUNNING_WINDOW}, -1) AS through"),
    )
    return (
        balances.filter("holders > 0")
        .withColumn("through", coalesce("through", last_month))
        .selectExpr(
            "*", "explode(sequence(month, through, INTERVAL 1 MONTH)) AS closing_month"
        )
        .join(prices, "closing_month")
        .selectExpr(
            "closing_month",
            "earned_month",
            "open_points",
            "holders",
            "double(open_points) * price AS liability",
        )
    )


def _balance_deltas(amounts: DataFrame) -> DataFrame:
    """Return changes in `cents` (hundredths of a point) and `holders` per member and vintage."""
    monthly_totals = aggregate(
        amounts, [MEMBER, "month"], earned="sum(earned)", redeemed="sum(redeemed)"
    )
    redemption = "if(redeemed > 0, struct(month, used - redeemed AS before, used AS after), NULL)"
    ledger = monthly_totals.selectExpr(
        "*",
        f"sum(earned) {_MEMBER_RUNNING_WINDOW} AS reached",
        f"sum(redeemed) {_MEMBER_RUNNING_WINDOW} AS used",
    ).selectExpr(
        "*", f"collect_list({redemption}) OVER (PARTITION BY {MEMBER}) AS redemptions"
    )

    remaining = "least(earned, greatest(reached - {}, 0))".format
    deltas = f"""array(struct(month, {remaining("used")} AS cents, 1 AS holders)) || transform(
        filter(redemptions, r -> r.month > month AND {remaining("r.after")} < {remaining("r.before")}),
        r -> struct(
            r.month AS month,
            {remaining("r.after")} - {remaining("r.before")} AS cents,
            -int(r.after >= reached) AS holders))"""
    open_vintages = ledger.filter(f"{remaining('used')} > 0")
    return open_vintages.selectExpr("month AS earned_month", f"inline({deltas})")


def _cumulative_point_prices(amounts: DataFrame) -> DataFrame:
    """Return the cumulative `price` per point by `closing_month`; null before any redemption."""
    decimal_sum = "sum(cast({} AS decimal(18,0)))".format
    monthly_totals = aggregate(
        amounts, ["month"], cost=decimal_sum("cost"), redeemed=decimal_sum("redeemed")
    )
    running_window = "OVER (ORDER BY month)"
    return monthly_totals.selectExpr(
        "month",
        f"coalesce(add_months(lead(month) {running_window}, -1), month) AS through",
        f"try_divide(double(sum(cost) {running_window}), double(sum(redeemed) {running_window})) AS price",
    ).selectExpr(
        "explode(sequence(month, through, INTERVAL 1 MONTH)) AS closing_month", "price"
    )
