"""Chart data for the management dashboard and the campaign report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_format, expr, lit

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, percent, ratio
from milekeeper.functions.labels import normalise_label
from milekeeper.functions.months import month_number_to_date, month_number
from milekeeper.operators.labels import standardize_labels
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.analytics.lifecycle import membership_events
from milekeeper.plans.reports.totals import member_totals
from milekeeper.schema import MEMBER

ALL_MEMBERS = "All members"

_BREAKDOWNS = ("loyalty_card", "province", "gender", "education", "marital_status")


def presentation_figures(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per data point: `deck`, `figure`, `category`, `series`, `measure`, `value`.

    The `dashboard` deck has one series for all members, and the `campaign_report` deck has the same
    figures with one series per enrollment type. The figures are `headline`, a `by_` breakdown for
    each main attribute and the enrollment year, `monthly_membership` and `monthly_flying`.
    Activity with no matching member is excluded.
    """
    return (
        _breakdowns(members, activity)
        .unionByName(_monthly_membership(members))
        .unionByName(_monthly_flying(members, activity))
    )


def _breakdowns(members: DataFrame, activity: DataFrame) -> DataFrame:
    aggs = {
        "members": "count(*)",
        "cancelled": "count(cancellation_date)",
        "clv": "sum(clv)",
        "months": "sum(months_recorded)",
        "flights": "sum(total_flights)",
        "distance": "sum(total_distance)",
        "earned": "sum(points_earned)",
        "redeemed": "sum(points_redeemed)",
        "cost": "sum(redemption_cost)",
    }
    group_cols = [
        *_BREAKDOWNS,
        "string(year(enrollment_date)) AS enrollment_year",
        "enrollment_type",
    ]
    figure_pairs = [
        f"'by_{name}', {name}" for name in (*_BREAKDOWNS, "enrollment_year")
    ]
    figure_pairs.append("'headline', 'total'")
    unpivoted = aggregate(
        member_totals(members, activity), group_cols, **aggs
    ).selectExpr(
        f"stack({len(figure_pairs)}, {', '.join(figure_pairs)}) AS (figure, category)",
        "enrollment_type",
        *aggs,
    )
    category_totals = aggregate(
        unpivoted,
        ["figure", "category", "enrollment_type"],
        **{c: f"sum({c})" for c in aggs},
    )
    canonical_label = F.min("category").over(
        Window.partitionBy("figure", normalise_label("category"))
    )
    return _build_figure_rows(
        category_totals.withColumn("category", canonical_label),
        members,
        members_enrolled=col("members"),
        members_active=expr("members - cancelled"),
        churn_rate_pct=percent("cancelled", "members"),
        avg_clv=ratio("clv", "members"),
        flights=col("flights"),
        avg_monthly_flights=ratio("flights", "months"),
        distance_km=col("distance"),
        points_earned=col("earned"),
        redemption_rate_pct=percent("redeemed", "earned", WIDE_DECIMAL_TYPE),
        redemption_cost=col("cost"),
    )


def _monthly_membership(members: DataFrame) -> DataFrame:
    return _build_figure_rows(
        _with_month_labels(
            membership_events(members, "enrollment_type"), "monthly_membership"
        ),
        members,
        enrollments=col("enrolled"),
        cancellations=col("cancelled"),
        net_enrollments=expr("enrolled - cancelled"),
    )


def _monthly_flying(members: DataFrame, activity: DataFrame) -> DataFrame:
    daily_totals = aggregate(
        activity.join(members, MEMBER),
        ["enrollment_type", "activity_date"],
        flights="sum(total_flights)",
        distance="sum(distance)",
        redeemed="sum(points_redeemed)",
    )
    with_month = daily_totals.withColumn("month", month_number("activity_date")).drop(
        "activity_date"
    )
    return _build_figure_rows(
        _with_month_labels(with_month, "monthly_flying"),
        members,
        flights=col("flights"),
        distance_km=col("distance"),
        points_redeemed=col("redeemed"),
    )


def _with_month_labels(totals: DataFrame, figure: str) -> DataFrame:
    labels = {
        "figure": lit(figure),
        "category": date_format(month_number_to_date("month"), "yyyy-MM"),
    }
    return totals.withColumns(labels).drop("month")


def _build_figure_rows(
    totals: DataFrame, members: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate each category per enrollment type and overall, then unpivot the measures."""
    keys = ["figure", "category"]
    sum_cols = [
        name for name in totals.columns if name not in (*keys, "enrollment_type")
    ]
    return (
        standardize_labels(totals, members, "enrollment_type")
        .groupingSets([keys, [*keys, "enrollment_type"]], *keys, "enrollment_type")
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols])
        .select(
            expr("if(enrollment_type IS NULL, 'dashboard', 'campaign_report') AS deck"),
            *keys,
            coalesce("enrollment_type", lit(ALL_MEMBERS)).alias("series"),
            *[
                measure.cast(WIDE_DECIMAL_TYPE).alias(name)
                for name, measure in measures.items()
            ],
        )
        .unpivot(["deck", *keys, "series"], list(measures), "measure", "value")
    )
