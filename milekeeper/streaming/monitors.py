"""Small monitoring tables for the activity stream: quality, lateness, tier trend and leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number
from pyspark.sql.streaming import DataStreamWriter

from milekeeper.operators.labels import standardize_labels
from milekeeper.operators.reshape import aggregate
from milekeeper.operators.sizes import repartition_small_scan
from milekeeper.plans.cleaning.activity import (
    PERIOD,
    activity_records,
    keyed_activity,
    keep_negative_candidates,
)
from milekeeper.schema import ACTIVITY, MEASURES, MEMBER, ROW_ID
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage
from milekeeper.sources.store import Store
from milekeeper.streaming.sink import build_store_writer, build_stateful_store_writer

DELIVERY_AUDIT = "delivery_audit"
MONTHLY_ARRIVALS = "monthly_arrivals"
ADJUSTMENTS = "adjustments"
TIER_TREND = "tier_trend"
LEADERBOARD = "leaderboard"

_FLIGHT_AGGREGATES = {
    "total_flights": "coalesce(sum(total_flights), 0)",
    "total_distance": "coalesce(sum(distance), 0)",
}


def delivery_audit_writer(raw: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain data quality counts per delivery day. The aggregation state is one row per day."""
    daily_counts_df = aggregate(
        activity_records(keep_negative_candidates(raw), "delivered_at", *MEASURES),
        ["date(delivered_at) AS delivery_day"],
        row_count="count(*)",
        missing_keys=f"count_if({MEMBER} IS NULL)",
        invalid_dates="count_if(activity_date IS NULL)",
        negative_rows=f"count_if(least({', '.join(MEASURES)}) < 0)",
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        store.write(DELIVERY_AUDIT, batch_df)

    return build_store_writer(daily_counts_df, folder, process_batch, "complete")


def late_activity_writer(
    raw: DataFrame, folder: str, grace_days: int = 10
) -> DataStreamWriter:
    """Maintain monthly totals by `arrival` status, and copy late rows to `adjustments`.

    A row is `late` if it was delivered more than `grace_days` whole days into the next month,
    `untimed` if it has no delivery time, and `on_time` otherwise. Processing time is not used.
    """
    arrival_status = expr(f"""
        CASE WHEN delivered_at IS NULL THEN 'untimed'
             WHEN date(delivered_at) >= add_months(activity_date, 1) + {grace_days} THEN 'late'
             ELSE 'on_time'
        END
    """)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        batch_df = repartition_small_scan(batch_df, ROW_ID)

        def select_with_arrival_status(*columns: str) -> DataFrame:
            return keyed_activity(batch_df, "delivered_at", *columns).withColumn(
                "arrival", arrival_status
            )

        group_keys = ["activity_date", "arrival"]
        activity_df = select_with_arrival_status("total_flights", "distance")
        totals_df = aggregate(
            activity_df, group_keys, row_count="count(*)", **_FLIGHT_AGGREGATES
        )
        late_df = (
            select_with_arrival_status(ROW_ID, *MEASURES)
            .filter("arrival = 'late'")
            .drop("arrival")
        )
        run_concurrently(
            store.spark,
            lambda: _add_totals(store, MONTHLY_ARRIVALS, totals_df, group_keys),
            lambda: store.append(ADJUSTMENTS, late_df),
        )

    return build_store_writer(raw, folder, process_batch)


def tier_trend_writer(
    raw: DataFrame, members: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain flights, distance and an exact count of flying members per month and card tier.

    Unmatched loyalty numbers have a null card. The state counts rows with flights per loyalty number
    and month. A member is counted once, in the batch where the batch count is positive and equals
    the running count.
    """
    cards_df = stage(
        standardize_labels(
            members.select(MEMBER, "loyalty_card"), members, "loyalty_card"
        )
    )
    group_keys = ["activity_date", "loyalty_card"]
    flight_row_count_expr = "count_if(total_flights > 0)"

    def process_batch(
        store: Store, batch_df: DataFrame, running_counts_df: DataFrame
    ) -> None:
        activity_df = keyed_activity(
            repartition_small_scan(batch_df, ROW_ID), "total_flights", "distance"
        )
        increments_df = (
            aggregate(
                activity_df,
                ACTIVITY.key,
                **_FLIGHT_AGGREGATES,
                in_batch=flight_row_count_expr,
            )
            .join(running_counts_df, list(ACTIVITY.key))
            .join(cards_df, MEMBER, "left")
            .selectExpr(
                *group_keys,
                *_FLIGHT_AGGREGATES,
                "bigint(in_batch > 0 AND in_batch = in_all) AS flying_members",
            )
        )
        _add_totals(store, TIER_TREND, increments_df, group_keys)

    counts_df = aggregate(
        keyed_activity(raw, "total_flights"), ACTIVITY.key, in_all=flight_row_count_expr
    )
    projected_df = raw.select(ROW_ID, MEMBER, *PERIOD, "total_flights", "distance")
    return build_stateful_store_writer(projected_df, counts_df, folder, process_batch)


def leaderboard_writer(
    raw: DataFrame, members: DataFrame, folder: str, places: int = 10
) -> DataStreamWriter:
    """Publish each year's top members by total distance after every batch.

    The aggregation state holds yearly totals per loyalty number and emits those updated by a batch.
    Totals never decrease, so only the previous leaderboard and those updates need to be ranked.
    """
    totals_df = aggregate(
        keyed_activity(raw, "distance").filter("distance IS NOT NULL"),
        ["year(activity_date) AS activity_year", MEMBER],
        total_distance="sum(distance)",
    )
    group_keys = ["activity_year", MEMBER, "loyalty_card"]
    rank_window = Window.partitionBy("activity_year").orderBy(
        desc("total_distance"), MEMBER
    )

    def select_top_members(df: DataFrame) -> DataFrame:
        ranked_df = df.withColumn("place", row_number().over(rank_window)).filter(
            f"place <= {places}"
        )
        return ranked_df.select(
            "activity_year", "place", MEMBER, "loyalty_card", "total_distance"
        )

    def process_batch(store: Store, updates_df: DataFrame) -> None:
        leaderboard_df = select_top_members(updates_df.join(members, MEMBER))
        if LEADERBOARD in store:
            candidates_df = leaderboard_df.unionByName(store.read(LEADERBOARD))
            leaderboard_df = select_top_members(
                aggregate(
                    candidates_df, group_keys, total_distance="max(total_distance)"
                )
            )
        store.write(LEADERBOARD, leaderboard_df)

    return build_store_writer(totals_df, folder, process_batch, "update")


def _add_totals(
    store: Store, table: str, increments_df: DataFrame, group_keys: list[str]
) -> None:
    """Merge increments into a small table of running totals."""
    if table in store:
        increments_df = increments_df.unionByName(store.read(table))
    sum_exprs = {
        name: f"sum({name})" for name in increments_df.columns if name not in group_keys
    }
    store.write(table, aggregate(increments_df, group_keys, **sum_exprs))
