"""Register published tables as named views for SQL users.

Views are read-only, so they cannot modify stored data. String columns are collated so that SQL
grouping and comparisons are case- and accent-insensitive, matching the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from milekeeper.functions.labels import COLLATION
from milekeeper.schema import Table
from milekeeper.sources.store import Store


def register_tables(store: Store, namespace: str, tables: Sequence[Table]) -> None:
    """Create the namespace if needed and register a view over each table's published files.

    Existing views are altered in place, so they stay available. The catalog cannot update multiple
    views atomically; use `register_temp_views` to give a session all tables from a single release.
    """
    spark = store.spark
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)}"
        f" LOCATION {_quote_literal(store.folder + '/_namespace')}"
    )
    for table in tables:
        view_name = f"{_quote_identifier(namespace)}.{_quote_identifier(table.name)}"
        path_glob = _quote_identifier(store.pattern(table.name))
        query = f"SELECT {', '.join(_collated_columns(table))} FROM parquet.{path_glob}"
        ddl_command = (
            "ALTER VIEW"
            if spark.catalog.tableExists(view_name)
            else "CREATE VIEW IF NOT EXISTS"
        )
        spark.sql(f"{ddl_command} {view_name} AS {query}")


def register_temp_views(store: Store, tables: Sequence[Table]) -> None:
    """Register each table in the store's release as a session-scoped view with the same name."""
    for table in tables:
        store.read(table.name).selectExpr(
            *_collated_columns(table)
        ).createOrReplaceTempView(table.name)


def _collated_columns(table: Table) -> list[str]:
    types = table.types | dict.fromkeys(table.texts, f"string COLLATE {COLLATION}")
    return [f"cast(`{name}` AS {type_}) AS `{name}`" for name, type_ in types.items()]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
