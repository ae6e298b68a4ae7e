"""Activity aggregations by month, quarter and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE, percent
from milekeeper.functions.months import month_number, truncate_to_month
from milekeeper.operators.labels import aggregate_by_standard_label, standardize_labels
from milekeeper.operators.reshape import aggregate
from milekeeper.operators.sizes import broadcast_if_small
from milekeeper.schema import MEMBER
from milekeeper.sources.scratch import stage

PERIOD_TYPES = ("month", "quarter", "year")
_PERIOD = ("period_type", "period_start")

# 2^14 registers give a standard error of 0.8%, in about 8 kB per sketch.
_SKETCH_BITS = 14


def calendar_rollup(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute activity totals and exact distinct flyer counts per calendar period.

    The cleaned calendar is used as is. Activity whose date is missing from the calendar, or has
    no period start, is grouped under a null `period_start`. Totals are pre-aggregated by day, so
    only the member keys for the distinct count need a large shuffle.
    """
    date_dim = broadcast_if_small(
        stage(calendar.withColumnRenamed("date", "activity_date"))
    )
    periods_expr = _explode_periods("start_of_{period}")

    def expand_to_periods(df: DataFrame) -> DataFrame:
        return df.join(date_dim, "activity_date", "left").selectExpr(
            *df.columns, periods_expr
        )

    daily_totals = aggregate(
        activity,
        ["activity_date"],
        row_count="count(*)",
        total_flights="sum(total_flights)",
        total_distance="sum(distance)",
    )
    flights = expand_to_periods(
        activity.filter("total_flights > 0").select(MEMBER, "activity_date")
    )
    flyer_counts = aggregate(
        flights, _PERIOD, flying_members=f"count(DISTINCT {MEMBER})"
    )
    measures = ("row_count", "total_flights", "total_distance", "flying_members")
    return aggregate(
        expand_to_periods(daily_totals).unionByName(
            flyer_counts, allowMissingColumns=True
        ),
        _PERIOD,
        **{name: f"coalesce(sum({name}), 0)" for name in measures},
    )


def monthly_flights(
    members: DataFrame, activity: DataFrame, label_col: str, *group_cols: str
) -> DataFrame:
    """Sum flights and count rows by standardized `label_col`, `month_start` and `group_cols`."""
    daily_totals = aggregate(
        activity.join(members, MEMBER),
        [label_col, "activity_date", *group_cols],
        total_flights="sum(total_flights)",
        row_count="count(*)",
    )
    with_month = daily_totals.withColumn(
        "month_start", truncate_to_month("activity_date")
    ).drop("activity_date")
    return aggregate_by_standard_label(
        with_month, members, [label_col], ["month_start", *group_cols]
    )


def year_over_year_flights(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Compare each province's monthly flights with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("province")
        .orderBy(month_number("month_start"))
        .rangeBetween(-12, -12)
    )
    growth = percent(
        "total_flights - prior_year_flights", "prior_year_flights", WIDE_DECIMAL_TYPE
    )
    return (
        monthly_flights(members, activity, "province")
        .drop("row_count")
        .withColumn(
            "prior_year_flights", F.sum("total_flights").over(prior_year_window)
        )
        .withColumn("growth_pct", growth)
    )


def monthly_flyer_sketches(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute total flights and a mergeable HyperLogLog sketch of flyers per card and month."""
    flights = activity.filter("total_flights > 0").join(members, MEMBER)
    daily_sketches = aggregate(
        flights,
        ["loyalty_card", "activity_date"],
        total_flights="sum(total_flights)",
        flyers=f"hll_sketch_agg({MEMBER}, {_SKETCH_BITS})",
    )
    return aggregate(
        standardize_labels(daily_sketches, members, "loyalty_card"),
        ["loyalty_card", "trunc(activity_date, 'month') AS month_start"],
        total_flights="sum(total_flights)",
        flyers="hll_union_agg(flyers)",
    )


def estimate_flyers(sketches: DataFrame) -> DataFrame:
    """Sum flights and estimate distinct flyers per card and period.

    Only the output of `monthly_flyer_sketches` is needed.
    """
    return aggregate(
        sketches.selectExpr("*", _explode_periods("trunc(month_start, '{period}')")),
        ["loyalty_card", *_PERIOD],
        total_flights="sum(total_flights)",
        flying_members="hll_sketch_estimate(hll_union_agg(flyers))",
    )


def _explode_periods(start_template: str) -> str:
    """Build a SQL `stack` expression that emits one row per period type.

    `start_template` is the SQL for the period's start date, with a `{period}` placeholder.
    """
    pairs = [
        f"'{period}', {start_template.format(period=period)}" for period in PERIOD_TYPES
    ]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(_PERIOD)})"
