"""Measure per-column distribution drift between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, spark_partition_id

from milekeeper.functions.labels import normalise_label
from milekeeper.operators.grouping import task_count
from milekeeper.operators.reshape import aggregate, union_with_label, union_all
from milekeeper.operators.sizes import broadcast_if_small
from milekeeper.schema import Table
from milekeeper.sources.scratch import stage, stage_with_metrics

_SIDES = ("stored", "extract")


def column_drift(stored: DataFrame, extract: DataFrame, table: Table) -> DataFrame:
    """Return each side's non-null and null counts, `new_values` and `drift` per non-key column.

    Strings are normalised and compared by total variation distance; a value is new if it is absent
    from `stored`. Numbers and dates are compared by the Kolmogorov-Smirnov distance; a value is new
    if it is outside the stored range. Both distances are exact, and null if a side has no values.
    """
    sides = {
        "stored": stored.select(*table.attributes),
        "extract": extract.select(*table.attributes),
    }
    stack_args = ", ".join(_cell(name, table.types[name]) for name in table.attributes)
    value_counts, (numeric_count,) = stage_with_metrics(
        aggregate(
            union_with_label(sides, "side").selectExpr(
                "side",
                f"stack({len(table.attributes)}, {stack_args}) AS (column_name, label, number)",
            ),
            ["column_name", "label", "number"],
            **{side: f"count_if(side = '{side}')" for side in _SIDES},
        ),
        "count(number)",
    )
    is_null = "label IS NULL AND number IS NULL"
    agg_exprs = {f"{side}_count": f"sum(if({is_null}, 0, {side}))" for side in _SIDES}
    agg_exprs |= {f"{side}_nulls": f"sum(if({is_null}, {side}, 0))" for side in _SIDES}
    totals = stage(aggregate(value_counts, ["column_name"], **agg_exprs))

    comparable = totals.filter("stored_count > 0 AND extract_count > 0")
    value_counts = value_counts.join(broadcast_if_small(comparable), "column_name")
    distances = union_all(
        [
            _categorical_distances(value_counts),
            _numeric_distances(value_counts, numeric_count),
        ]
    )
    names = stored.sparkSession.range(1).select(
        explode(lit(table.attributes)).alias("column_name")
    )
    return (
        names.join(totals, "column_name", "left")
        .fillna(0)
        .join(distances, "column_name", "left")
    )


def _cell(name: str, dtype: str) -> str:
    if dtype == "string":
        return f"'{name}', {name}, cast(NULL AS decimal(28,2))"
    numeric_expr = f"unix_date({name})" if dtype == "date" else name
    return f"'{name}', string(NULL), cast({numeric_expr} AS decimal(28,2))"


def _categorical_distances(value_counts: DataFrame) -> DataFrame:
    category_counts = (
        value_counts.filter("label IS NOT NULL")
        .groupBy(
            "column_name", "stored_count", "extract_count", normalise_label("label")
        )
        .agg(*[F.sum(side).alias(side) for side in _SIDES])
    )
    return _aggregate_distances(
        category_counts, "stored = 0", f"sum({_scaled_share_diff(*_SIDES)}) / 2"
    )


def _numeric_distances(value_counts: DataFrame, size: int) -> DataFrame:
    """Compute KS distances from cumulative counts, using range partitions and their offsets."""
    num_partitions = task_count(value_counts.sparkSession, size)
    partitioned = value_counts.filter("number IS NOT NULL").repartitionByRange(
        num_partitions, "column_name", "number"
    )
    partitioned = stage(partitioned.withColumn("band", spark_partition_id()))
    partition_totals = aggregate(
        partitioned,
        ["column_name", "band"],
        **{side: f"sum({side})" for side in _SIDES},
    )
    offset_window = "OVER (PARTITION BY column_name ORDER BY band)"
    offsets = partition_totals.selectExpr(
        "column_name",
        "band",
        *[f"sum({s}) {offset_window} - {s} AS {s}_before" for s in _SIDES],
    )
    partition_window = "OVER (PARTITION BY column_name, band ORDER BY number)"
    cumulative = partitioned.join(
        broadcast_if_small(stage(offsets)), ["column_name", "band"]
    ).selectExpr(
        "*",
        *[f"{s}_before + sum({s}) {partition_window} AS {s}_so_far" for s in _SIDES],
    )
    is_out_of_range = "stored = 0 AND stored_so_far IN (0, stored_count)"
    return _aggregate_distances(
        cumulative,
        is_out_of_range,
        f"max({_scaled_share_diff('stored_so_far', 'extract_so_far')})",
    )


def _scaled_share_diff(stored: str, extract: str) -> str:
    """Build SQL for the absolute difference in proportions, scaled by both totals to an integer."""
    exact_product = "cast({} AS decimal(18,0)) * cast({} AS decimal(18,0))".format
    return f"abs({exact_product(stored, 'extract_count')} - {exact_product(extract, 'stored_count')})"


def _aggregate_distances(rows: DataFrame, is_new: str, distance_expr: str) -> DataFrame:
    return aggregate(
        rows,
        ["column_name"],
        new_values=f"sum(if({is_new}, extract, 0))",
        drift=f"least(double({distance_expr}) / (double(max(stored_count)) * max(extract_count)), 1)",
    )
