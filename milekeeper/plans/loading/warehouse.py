"""Storage layout of the typed tables.

Activity is partitioned by month, so restating a month rewrites only that partition. A stored
table may have a `merge_action` column in addition to its declared columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from milekeeper.operators.grouping import repartition_for_write
from milekeeper.schema import ACTIVITY, TABLES, Table
from milekeeper.sources.catalog import register_temp_views, register_tables
from milekeeper.sources.store import Store

MONTH_PARTITION_EXPR = "year(activity_date) * 100 + month(activity_date)"


def read_stored(
    store: Store, table: Table, partitions: Iterable[str] | None = None
) -> DataFrame:
    """Read a stored table, selecting only its declared columns."""
    return store.read(table.name, partitions).selectExpr(*table.columns)


def overwrite_table(store: Store, table: Table, df: DataFrame) -> None:
    """Overwrite a table. Non-empty activity is partitioned by month; the rest are unpartitioned."""
    store.detach(table.name)
    months = write_month_partitions(store, df) if table is ACTIVITY else []
    if not months:
        store.write(table.name, df)


def write_month_partitions(
    store: Store, df: DataFrame, like: DataFrame | None = None
) -> list[str]:
    """Add or overwrite the activity partitions for the months in `df`, and return those months.

    `like` is passed to `repartition_for_write`.
    """
    month = expr(MONTH_PARTITION_EXPR)
    return store.write_parts(
        ACTIVITY.name, repartition_for_write(df, month, like), month
    )


def publish_tables(store: Store, **metadata) -> None:
    """Publish the store and, if it has a namespace, point the catalog at the new files."""
    store.publish(**metadata)
    refresh_catalog(store)


def refresh_catalog(store: Store) -> None:
    """Register the tables under the namespace recorded at load time, if any."""
    if namespace := store.notes.get("namespace"):
        register_tables(
            store, namespace, [table for table in TABLES if table.name in store]
        )


def query_tables(spark: SparkSession, table_folder: str, statement: str) -> DataFrame:
    """Run SQL against `loyalty`, `activity`, `calendar` and `dictionary` in `table_folder`.

    The temp views reflect the latest completed load and remain available in the session. String
    columns are cast to plain `string`. Raises `FileNotFoundError` if there is no completed load.
    """
    store = Store(spark, table_folder)
    if not all(
        table.name in store and f"refused_{table.name}" in store for table in TABLES
    ):
        raise FileNotFoundError(f"{table_folder} holds no finished load")
    register_temp_views(store, TABLES)
    result = spark.sql(statement)
    # Rename columns by position, because a join may return duplicate column names.
    schema = result.schema
    renamed = result.toDF(*map(str, range(len(result.columns))))
    columns = [
        renamed[i].cast("string") if isinstance(f.dataType, StringType) else renamed[i]
        for i, f in enumerate(schema)
    ]
    return renamed.select(*columns).toDF(*schema.names)
