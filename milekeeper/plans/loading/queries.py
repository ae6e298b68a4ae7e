"""Export job for the loaded tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milekeeper.plans.loading.roundtrip import export_verified
from milekeeper.sources.store import output_store
from milekeeper.sources.tables import read_loaded


def csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export members and activity as verified load-ready CSV; return the reloaded members."""
    members, activity = read_loaded(spark, data_dir)
    store = output_store(spark, output)
    export_verified(store, loyalty=members, activity=activity)
    return store.read("loyalty")
