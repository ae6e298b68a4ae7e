"""Load cleaned CSV into typed tables, enforcing not-null, bounds, check and key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from milekeeper.errors import IntegrityError
from milekeeper.operators.constraints import (
    LOADED,
    OUTCOME,
    is_loaded,
    reject_orphans,
    reject_duplicate_keys,
    validation_outcome,
)
from milekeeper.operators.grouping import repartition_for_write
from milekeeper.operators.reshape import aggregate, union_with_label
from milekeeper.plans.loading.warehouse import (
    MONTH_PARTITION_EXPR,
    publish_tables,
    read_stored,
)
from milekeeper.schema import (
    ACTIVITY,
    CALENDAR,
    DICTIONARY,
    LOYALTY,
    MEMBER,
    ROW_ID,
    TABLES,
    Table,
)
from milekeeper.session import run_concurrently
from milekeeper.sources.csv import read_typed_csv
from milekeeper.sources.lines import with_file_order
from milekeeper.sources.scratch import stage, temporary_staging
from milekeeper.sources.store import UNPARTITIONED, Store

NAMESPACE = "rewards"

_REJECTED = "refused"


def load_tables(
    spark: SparkSession,
    clean_folder: str,
    table_folder: str,
    namespace: str = NAMESPACE,
    strict: bool = False,
    source: str | None = None,
) -> DataFrame:
    """Overwrite the four typed tables with cleaned data and return row counts by outcome.

    Rows are either loaded unchanged or written to `refused_<table>` with their outcome. If
    `strict`, any rejected row raises `IntegrityError` and the existing tables are left intact.
    Other tables in the folder, such as a stored trend, derive from the old data and are dropped.
    """
    clean_store = Store(spark, clean_folder)
    store = Store(spark, table_folder)
    for name in store.tables:
        store.detach(name)

    def load(*tables: Table) -> None:
        for table in tables:
            extra_types = dict(
                clean_store.read(table.name).dtypes[len(table.columns) :]
            )
            df = read_typed_csv(
                spark, clean_store.folders(table.name), table.clean_types | extra_types
            )
            with temporary_staging(spark):
                load_table(store, table, with_file_order(df.select(*table.columns)))

    run_concurrently(
        spark,
        lambda: load(LOYALTY, ACTIVITY),
        lambda: load(CALENDAR),
        lambda: load(DICTIONARY),
    )

    outcomes = store.write("load_outcomes", count_outcomes(store))
    row_counts = {
        f"{table}.{outcome}": count for table, outcome, count in outcomes.collect()
    }
    if strict and any(not name.endswith(f".{LOADED}") for name in row_counts):
        raise IntegrityError(f"rows were refused, so nothing is loaded: {row_counts}")
    publish_tables(store, namespace=namespace, source=source, row_counts=row_counts)
    return outcomes


def load_table(store: Store, table: Table, df: DataFrame) -> None:
    """Write the rows that satisfy the table's constraints and quarantine the rest.

    Valid rows are deduplicated by key, keeping the lowest `row_id`. Outcomes are computed in the
    same pass that writes both the valid and the rejected rows.
    """
    validated = stage(df.withColumn(OUTCOME, validation_outcome(table)))
    if table is ACTIVITY:
        validated = reject_orphans(validated, read_stored(store, LOYALTY), MEMBER)
    validated = reject_duplicate_keys(validated, table)
    all_rows = validated.select(
        *[col(name).try_cast(type_).alias(name) for name, type_ in table.types.items()],
        when(~is_loaded(), struct(*table.columns, OUTCOME)).alias(_REJECTED),
        ROW_ID,
    )
    valid_partition = (
        f"string({MONTH_PARTITION_EXPR})" if table is ACTIVITY else f"'{UNPARTITIONED}'"
    )
    partition = expr(f"if({_REJECTED} IS NULL, {valid_partition}, '{_REJECTED}')")
    store.detach(table.name)
    store.write_parts(
        table.name, repartition_for_write(all_rows, partition).drop(ROW_ID), partition
    )
    rejected_rows = store.split_off(table.name, _REJECTED).select(f"{_REJECTED}.*")
    store.write(f"refused_{table.name}", rejected_rows)
    if not store.parts(table.name):
        store.write(table.name, store.read(table.name))


def count_outcomes(store: Store) -> DataFrame:
    """Count the written rows by table and outcome."""
    outcomes = {
        table.name: store.read(table.name)
        .select(lit(LOADED).alias(OUTCOME))
        .unionByName(store.read(f"refused_{table.name}").select(OUTCOME))
        for table in TABLES
    }
    return aggregate(
        union_with_label(outcomes, "table_name"),
        ["table_name", OUTCOME],
        row_count="count(*)",
    )
