"""Enforce and audit a table's not-null, bounds, check and key constraints.

Parquet does not enforce constraints, so these checks run as jobs over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from milekeeper.errors import IntegrityError
from milekeeper.functions.amounts import total
from milekeeper.functions.labels import normalise_label
from milekeeper.operators.duplicates import flag_duplicates
from milekeeper.operators.joins import flag_orphans, anti_join_aggregated
from milekeeper.operators.reshape import aggregate_to_long
from milekeeper.schema import ROW_ID, Field, Table

OUTCOME = "outcome"
LOADED = "loaded"


def count_missing_values(rows: DataFrame, table: Table) -> DataFrame:
    """Return the null count (`violations`) and `rows_checked` for each required column."""
    counts = {
        name: expr(
            f"struct(count_if({predicate}) AS violations, count(*) AS rows_checked)"
        )
        for name, predicate in _null_violations(table).items()
    }
    return aggregate_to_long(rows, counts, "column_name", "found").select(
        "column_name", "found.*"
    )


def count_exceeded_bounds(rows: DataFrame, table: Table) -> DataFrame:
    """Count the values in each bounded column that are too long or overflow after rounding."""
    counts = {
        name: expr(f"count_if({predicate})")
        for name, predicate in _bound_violations(table).items()
    }
    return aggregate_to_long(rows, counts, "column_name", "violations")


def count_failed_checks(rows: DataFrame, table: Table) -> DataFrame:
    """Return the failing row count (`violations`) and `first_row_id` for each check constraint."""
    counts = {
        name: expr(
            f"struct(count_if({predicate}) AS violations,"
            f" min({ROW_ID}) FILTER (WHERE {predicate}) AS first_row_id)"
        )
        for name, predicate in _check_violations(table).items()
    }
    return aggregate_to_long(rows, counts, "column_name", "found").select(
        "column_name", "found.*"
    )


def count_key_conflicts(rows: DataFrame, table: Table) -> DataFrame:
    """Return a one-row summary of null and duplicate primary keys."""
    key_counts = rows.groupBy(*table.key).agg(F.count("*").alias("copies"))
    if string_keys := _string_key_columns(table):
        keys = [
            normalise_label(name).alias(name) if name in string_keys else name
            for name in table.key
        ]
        key_counts = key_counts.groupBy(*keys).agg(F.sum("copies").alias("copies"))
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
    return key_counts.agg(
        total(f"if({key_not_null}, 0, copies)").alias("null_key_rows"),
        expr(f"count_if({key_not_null} AND copies > 1) AS duplicate_keys"),
        total(f"if({key_not_null}, copies - 1, 0)").alias("surplus_rows"),
        expr(
            f"coalesce(max(copies) FILTER (WHERE {key_not_null}), 0) AS max_rows_per_key"
        ),
    )


def count_orphans(
    child_df: DataFrame, parent_dfs: dict[str, DataFrame], key: str
) -> DataFrame:
    """Count the child rows and keys missing from each parent table, ignoring null foreign keys.

    The child table is scanned once and aggregated to one row per key before any join.
    """
    key_counts = (
        child_df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .filter(f"{key} IS NOT NULL")
    )
    counts = {}
    for index, (name, parent_df) in enumerate(parent_dfs.items()):
        match_col = f"_in_parent_{index}"
        key_counts = key_counts.join(
            parent_df.select(key).distinct().withColumn(match_col, lit(True)),
            key,
            "left",
        )
        counts[name] = struct(
            total(f"if({match_col}, 0, copies)").alias("orphan_rows"),
            expr(f"count_if({match_col} IS NULL) AS orphan_keys"),
        )
    orphan_counts = aggregate_to_long(key_counts, counts, "parent_table", "found")
    return orphan_counts.selectExpr(
        "parent_table", "found.*", "found.orphan_rows = 0 AS holds"
    )


def validation_outcome(table: Table) -> Column:
    """Return the first type of row-level constraint that a row violates, or `loaded` if none."""
    violations_by_type = {
        "null_value": _null_violations(table),
        "out_of_bounds": _bound_violations(table),
        "failed_check": _check_violations(table),
    }
    cases = [
        f"WHEN {' OR '.join(predicates.values())} THEN '{outcome}'"
        for outcome, predicates in violations_by_type.items()
        if predicates
    ]
    return expr(f"CASE {' '.join(cases)} ELSE '{LOADED}' END")


def is_loaded() -> Column:
    return col(OUTCOME) == LOADED


def reject_orphans(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Reject loaded rows whose key is missing from `members`, with outcome `no_member`."""
    return _reject_flagged(flag_orphans(rows, members, key), "is_orphan", "no_member")


def reject_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Reject every loaded row after the first for each key, with outcome `duplicate_key`."""
    flagged = flag_duplicates(
        rows, table.key, ROW_ID, is_loaded(), _string_key_columns(table)
    )
    return _reject_flagged(flagged, "is_repeat", "duplicate_key")


def require_parents(child_df: DataFrame, parent_df: DataFrame, key: str) -> None:
    """Raise `IntegrityError` if any non-null foreign key is missing from the parent table."""
    orphans = anti_join_aggregated(
        child_df.select(key).dropna().distinct(), parent_df, key
    )
    if count := orphans.count():
        raise IntegrityError(f"{count} values of {key} have no parent row")


def require_unique_keys(rows: DataFrame, table: Table) -> None:
    """Raise `IntegrityError` unless every row has a unique, non-null primary key."""
    conflicts = count_key_conflicts(rows, table).first()
    if conflicts.null_key_rows or conflicts.duplicate_keys:
        raise IntegrityError(f"the key of {table.name} is broken: {conflicts.asDict()}")


def _reject_flagged(rows: DataFrame, flag_col: str, outcome: str) -> DataFrame:
    outcome_expr = expr(
        f"if({OUTCOME} = '{LOADED}' AND {flag_col}, '{outcome}', {OUTCOME})"
    )
    return rows.withColumn(OUTCOME, outcome_expr).drop(flag_col)


def _string_key_columns(table: Table) -> list[str]:
    return [name for name in table.key if name in table.texts]


def _null_violations(table: Table) -> dict[str, str]:
    return {f.name: f"{f.name} IS NULL" for f in table.fields if f.required}


def _check_violations(table: Table) -> dict[str, str]:
    return {f.name: f"NOT ({f.check})" for f in table.fields if f.check}


def _bound_violations(table: Table) -> dict[str, str]:
    return {
        f.name: predicate for f in table.fields if (predicate := _bound_violation(f))
    }


def _bound_violation(field: Field) -> str | None:
    name = field.name
    if field.max_chars:
        return f"char_length({name}) > {field.max_chars}"
    if field.max_bytes:
        return f"octet_length({name}) > {field.max_bytes}"
    if field.scale is not None:
        cast_expr = f"try_cast(bround({name}, {field.scale}) AS {field.type})"
        return f"({name} IS NOT NULL AND {cast_expr} IS NULL)"
    return None
