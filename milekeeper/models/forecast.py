"""Forecast monthly flights by province.

The forecast is the product of three factors: the province's recorded member count, extrapolated
from its trend over the last year; the seasonal rate of flights per member, pooled over all provinces
and years; and the province's recent ratio of actual to expected flights. After the initial
aggregation, everything is computed on a table with one row per province and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from milekeeper.functions.months import month_number_to_date, month_number
from milekeeper.models.learning import FitResult
from milekeeper.operators.reshape import aggregate
from milekeeper.plans.analytics.periods import monthly_flights
from milekeeper.sources.scratch import stage


def fit_forecast(
    members: DataFrame, activity: DataFrame, cutoff: date, horizon: int = 6
) -> FitResult:
    """Forecast `horizon` months starting at the cutoff month, using only earlier months.

    Members who enroll on or after the cutoff are excluded from the fit, even if they have activity
    rows dated before it. Each forecast row includes `actual_flights` and `baseline_flights`, a
    seasonal naive baseline taken from the same month a year earlier.
    """
    cutoff_month = cutoff.year * 12 + cutoff.month - 1
    members = members.withColumn("was_enrolled", col("enrollment_date") < cutoff)
    monthly_totals = monthly_flights(members, activity, "province", "was_enrolled")
    series = aggregate(
        monthly_totals.withColumn("step", month_number("month_start") - cutoff_month),
        ["province", "step"],
        total_flights="sum(total_flights)",
        flights="sum(total_flights) FILTER (WHERE was_enrolled)",
        members="sum(row_count) FILTER (WHERE was_enrolled)",
    )
    series = stage(series)
    history = series.filter("step < 0").withColumn("season", expr("pmod(step, 12)"))
    seasonal_rates = aggregate(history, ["season"], rate="sum(flights) / sum(members)")
    overall_rate = history.selectExpr("sum(flights) / sum(members)").scalar()

    recent_filter = "FILTER (WHERE step >= -12 AND members > 0)"
    province_trends = aggregate(
        history.join(seasonal_rates, "season"),
        ["province"],
        level=f"avg(members) {recent_filter}",
        centre=f"avg(step) {recent_filter}",
        slope=f"regr_slope(members, step) {recent_filter}",
        keenness=f"try_divide(sum(flights) {recent_filter}, sum(members * rate) {recent_filter})",
    )
    expected_members = "greatest(level + coalesce(slope, 0) * (step - centre), 0)"
    actual = series.selectExpr("province", "step", "total_flights AS actual")
    baseline = series.selectExpr(
        "province", "step + 12 AS step", "total_flights AS baseline"
    )
    forecasts = (
        province_trends.withColumn("step", expr(f"explode(sequence(0, {horizon - 1}))"))
        .withColumn("season", expr("pmod(step, 12)"))
        .join(seasonal_rates, "season", "left")
        .withColumn("rate", coalesce("rate", overall_rate))
        .join(actual, ["province", "step"], "left")
        .join(baseline, ["province", "step"], "left")
        .select(
            "province",
            month_number_to_date(f"{cutoff_month} + step").alias("month_start"),
            expr("coalesce(actual, 0) AS actual_flights"),
            expr("coalesce(baseline, 0) AS baseline_flights"),
            expr(
                f"round(greatest({expected_members} * rate * keenness, 0), 4) AS forecast_flights"
            ),
        )
    )
    return FitResult(forecasts, _compute_error_metrics)


def _compute_error_metrics(forecasts: DataFrame) -> DataFrame:
    """Sum absolute errors per province, with a grand total row whose province is null."""
    return forecasts.rollup("province").agg(
        expr("sum(abs(forecast_flights - actual_flights)) AS forecast_error"),
        expr("sum(abs(baseline_flights - actual_flights)) AS baseline_error"),
    )
