"""Member segmentation by attributes, customer lifetime value (CLV) and flight activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, percent, ratio
from milekeeper.functions.months import month_number
from milekeeper.operators.joins import lookup_join
from milekeeper.operators.labels import standardize_labels
from milekeeper.operators.ranks import histogram, values_at_ranks, with_position
from milekeeper.operators.reshape import aggregate
from milekeeper.operators.sampling import stratified_sample
from milekeeper.plans.analytics.histories import latest_month
from milekeeper.plans.reports.totals import (
    HAS_ACTIVITY,
    VALUE_COUNTS,
    member_status,
    member_totals,
)
from milekeeper.schema import MEMBER
from milekeeper.sources.scratch import stage

# A member scores above k when at least ceil(k * n / 5) members have a lower value, i.e. when
# their value exceeds the value at that rank.
_QUINTILE_RANKS = {f"cut_{k}": f"({k} * n + 4) div 5" for k in range(1, 5)}
_RFM_SCORE_COLUMNS = {
    "recency_score": "last_month",
    "frequency_score": "total_flights",
    "value_score": "clv",
}


def member_summary(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each member's status and activity totals, with zeros if they have no activity."""
    totals = member_totals(members.select(MEMBER, member_status()), activity)
    return totals.drop(*VALUE_COUNTS).fillna(0)


def segment_cube(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Build a cube of member count, average CLV and activity by province, card, gender and status.

    The cube expands each input row into 16 grouping sets, so members are first pre-aggregated to
    the finest segment grain.
    """
    label_cols = ["province", "loyalty_card", "gender"]
    aggs = {
        "member_count": "count(*)",
        "clv": "sum(clv)",
        "total_flights": "coalesce(sum(total_flights), 0)",
        "total_distance": "coalesce(sum(total_distance), 0)",
    }
    totals = member_totals(members, activity).select("*", member_status())
    segment_totals = aggregate(totals, [*label_cols, "member_status"], **aggs)
    return (
        standardize_labels(segment_totals, members, *label_cols)
        .cube(*label_cols, "member_status")
        .agg(*[F.sum(name).alias(name) for name in aggs])
        .select(
            *label_cols,
            "member_status",
            "member_count",
            ratio("clv", "member_count").alias("avg_clv"),
            "total_flights",
            "total_distance",
        )
    )


def clv_deciles(members: DataFrame) -> DataFrame:
    """Summarize CLV and churn by CLV decile, where decile 1 has the highest values."""
    member_clv = members.selectExpr(
        MEMBER, "clv", "cancellation_date IS NOT NULL AS has_cancelled"
    )
    ranked, row_count = with_position(member_clv, desc("clv"), MEMBER)
    deciles = aggregate(
        ranked,
        [f"int(10 * (position - 1) div {max(row_count, 1)}) + 1 AS decile"],
        member_count="count(*)",
        min_clv="min(clv)",
        max_clv="max(clv)",
        total_clv=f"cast(sum(clv) AS {WIDE_DECIMAL_TYPE})",
        cancelled="count_if(has_cancelled)",
    )
    pct_cols = {
        "clv_share_pct": percent("total_clv", "all_clv", WIDE_DECIMAL_TYPE),
        "churn_rate_pct": percent("cancelled", "member_count"),
    }
    deciles = deciles.withColumn(
        "all_clv", F.sum("total_clv").over(Window.partitionBy())
    )
    return deciles.withColumns(pct_cols).drop("cancelled", "all_clv")


def rfm_segments(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Assign recency, frequency and monetary value (RFM) scores to members who have flown.

    Scores range from 1 to 5, based on the share of flyers with a lower value. They are derived from
    four exact quintile thresholds per measure, which avoids ranking individual members.
    """
    flight_totals = aggregate(
        activity.filter("total_flights > 0"),
        [MEMBER],
        last_flight="max(activity_date)",
        total_flights="sum(total_flights)",
    )
    flyers = stage(
        flight_totals.join(members, MEMBER).select(
            MEMBER,
            month_number("last_flight").alias("last_month"),
            "total_flights",
            "clv",
        )
    )
    measures = flyers.unpivot([], list(_RFM_SCORE_COLUMNS.values()), "measure", "value")
    value_counts, split_points = histogram(measures, ["measure"], "value")
    quintiles = values_at_ranks(
        value_counts, "measure", "value", _QUINTILE_RANKS, split_points
    ).take(len(_RFM_SCORE_COLUMNS))
    thresholds = {
        row.measure: [row[name] for name in _QUINTILE_RANKS] for row in quintiles
    }

    scores = [
        sum(
            (
                (col(measure) > threshold).cast("int")
                for threshold in thresholds.get(measure, [])
            ),
            lit(1),
        )
        for measure in _RFM_SCORE_COLUMNS.values()
    ]
    return flyers.select(
        MEMBER,
        (latest_month(activity) - col("last_month")).alias("recency_months"),
        "total_flights",
        *[score.alias(name) for score, name in zip(scores, _RFM_SCORE_COLUMNS)],
    )


def top_members_per_segment(
    members: DataFrame, activity: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` members by distance in each province and card tier, including ties.

    Distinct distances are ranked instead of members, so a segment's members are never shuffled to
    a single task, even if they all tie. Spark prunes to the top distances before it shuffles by
    segment.
    """
    segment_cols = ["province", "loyalty_card"]
    flyers = member_totals(members, activity).filter(HAS_ACTIVITY)
    flyers = standardize_labels(
        flyers.select(MEMBER, *segment_cols, "total_distance"), members, *segment_cols
    )
    flyers = stage(
        flyers.select(MEMBER, struct(*segment_cols, "total_distance").alias("result"))
    )

    rank_window = Window.partitionBy(
        *[f"result.{name}" for name in segment_cols]
    ).orderBy(desc("result.total_distance"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    top_distances = (
        flyers.groupBy("result")
        .count()
        .withColumn("step", row_number().over(rank_window))
        .filter(col("step") <= top_n)
        .select("result", rank.alias("rank"))
        .filter(col("rank") <= top_n)
    )
    top_members = lookup_join(flyers, top_distances, "result", "inner")
    return top_members.selectExpr(MEMBER, "result.*", "int(rank) AS distance_rank")


def sample_members(
    members: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample stratified by card and status, with each member's `weight`."""
    candidates = members.select(MEMBER, "loyalty_card", member_status(), "clv")
    candidates = standardize_labels(candidates, members, "loyalty_card")
    return stratified_sample(
        candidates, ["loyalty_card", "member_status"], MEMBER, sampling_interval, seed
    )
