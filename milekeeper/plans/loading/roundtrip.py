"""Export typed tables as load-ready CSV and verify the round trip with checksums."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from milekeeper.errors import IntegrityError
from milekeeper.operators.changes import checksum
from milekeeper.session import run_concurrently
from milekeeper.sources.csv import NULL_TOKEN
from milekeeper.sources.store import Store


def export_verified(store: Store, **tables: DataFrame) -> None:
    """Publish the tables as CSV, or raise `IntegrityError` if any fails the round-trip check.

    The only allowed difference is that a string equal to the null token reads back as null.
    """
    run_concurrently(
        store.spark,
        *[partial(_export_and_verify, store, *item) for item in tables.items()],
    )
    store.publish()


def _export_and_verify(store: Store, name: str, rows: DataFrame) -> None:
    string_columns = [column for column, type_ in rows.dtypes if type_ == "string"]
    expected = rows.withColumns(
        {column: nullif(column, lit(NULL_TOKEN)) for column in string_columns}
    )

    def write_and_checksum() -> str:
        store.write_csv(name, rows)
        return checksum(store.read(name))

    expected_hash, actual_hash = run_concurrently(
        store.spark, lambda: checksum(expected), write_and_checksum
    )
    if expected_hash != actual_hash:
        raise IntegrityError(f"{name} does not read back from CSV as it was written")
