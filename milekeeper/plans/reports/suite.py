"""Publish the eight standard reports together from a single snapshot of the tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, explode, row_number
from pyspark.sql.types import NumericType

from milekeeper.functions.amounts import WIDE_DECIMAL_TYPE
from milekeeper.operators.reshape import union_with_label
from milekeeper.plans.reports import standard
from milekeeper.plans.reports.totals import VALUE_COUNTS, member_totals
from milekeeper.schema import ACTIVITY, LOYALTY, MEMBER
from milekeeper.session import run_concurrently
from milekeeper.sources.scratch import stage, temporary_staging
from milekeeper.sources.store import Store
from milekeeper.sources.tables import require_types


@dataclass(frozen=True)
class Report:
    """A report definition: builder, input source, key and optional descending sort measure."""

    build: Callable[[DataFrame], DataFrame]
    source: str
    key: tuple[str, ...]
    ranked_by: str | None = None

    @property
    def name(self) -> str:
        return self.build.__name__


REPORTS = (
    Report(standard.tier_value_profile, "members", ("loyalty_card",), "avg_clv"),
    Report(
        standard.members_by_region, "members", ("province", "gender"), "member_count"
    ),
    Report(
        standard.activity_by_tier, "totals", ("loyalty_card",), "total_distance_miles"
    ),
    Report(standard.monthly_trend, "activity", ("activity_year", "activity_month")),
    Report(
        standard.redemption_by_education,
        "totals",
        ("education",),
        "total_points_earned",
    ),
    Report(standard.cohort_churn, "members", ("enrollment_cohort_year",)),
    Report(standard.active_vs_churned, "totals", ("member_status",)),
    Report(standard.top_members, "totals", (MEMBER,), "total_distance"),
)

_SHARED_COLUMNS = (
    MEMBER,
    "city",
    "province",
    "education",
    "loyalty_card",
    "clv",
    "cancellation_date",
    "months_recorded",
    "total_flights",
    "total_distance",
    "points_earned",
    "points_redeemed",
    "redemption_cost",
    *VALUE_COUNTS,
)


def write_reports(members: DataFrame, activity: DataFrame, store: Store) -> None:
    """Write one table per report, staging the large join once for the four reports that use it."""
    require_types(members, LOYALTY.types, "the member table")
    require_types(activity, ACTIVITY.types, "the activity table")

    sources = {
        "members": lambda: members,
        "activity": lambda: activity,
        "totals": lambda: stage(
            member_totals(members, activity).selectExpr(*_SHARED_COLUMNS)
        ),
    }

    def write_source_reports(source: str) -> None:
        source_df = sources[source]()
        store.write_all(
            **{r.name: r.build(source_df) for r in REPORTS if r.source == source}
        )

    with temporary_staging(store.spark):
        run_concurrently(
            store.spark, *[partial(write_source_reports, source) for source in sources]
        )


def publish_reports(
    members: DataFrame, activity: DataFrame, output_dir: str
) -> DataFrame:
    """Atomically replace the reports in `output_dir` and return them in long format."""
    store = Store(members.sparkSession, output_dir)
    write_reports(members, activity, store)
    store.publish(source=None)
    return read_reports(store)


def read_reports(store: Store) -> DataFrame:
    """Read all reports in long format, with one row per report, report row and measure."""
    reports_df = union_with_label(
        {r.name: _to_common_schema(store.read(r.name), r) for r in REPORTS}, "report"
    )
    # Reports have only one row per label or month, so each fits in a single window partition.
    report_window = Window.partitionBy("report").orderBy(
        desc("ranking"), "numbers", "key_1", "key_2"
    )
    return (
        reports_df.withColumn("row_position", row_number().over(report_window))
        .select("*", explode("measures").alias("measure", "measure_value"))
        .select("report", "key_1", "key_2", "measure", "row_position", "measure_value")
    )


def _to_common_schema(df: DataFrame, report: Report) -> DataFrame:
    """Project a report to key columns, sort columns and a map of measures."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    measure_entries = [
        f"'{name}', cast({name} AS {WIDE_DECIMAL_TYPE})"
        for name in numeric_cols
        if name not in report.key
    ]
    numeric_sort_keys = [
        f"bigint({name})" if name in numeric_cols else "0L" for name in report.key
    ]
    key_1, key_2, *_ = (*report.key, "''")
    return df.selectExpr(
        f"string({key_1}) AS key_1",
        f"string({key_2}) AS key_2",
        f"cast({report.ranked_by or 0} AS {WIDE_DECIMAL_TYPE}) AS ranking",
        f"array({', '.join(numeric_sort_keys)}) AS numbers",
        f"map({', '.join(measure_entries)}) AS measures",
    )
