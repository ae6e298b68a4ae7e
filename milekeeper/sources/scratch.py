"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from milekeeper.sources.files import Location

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, below the folder named in `spark.checkpoint.dir`."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def staging_folder(spark: SparkSession) -> str:
    """Return a unique staging path, cleaned up by the enclosing `temporary_staging`, if any."""
    return f"{_work_folder.get() or _scratch_root(spark)}/staged-{uuid4().hex}"


@contextmanager
def temporary_staging(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the data staged within this context on exit.

    Yields a function that stages a DataFrame in the outer context, so it survives the cleanup.
    """
    outer_context = copy_context()
    with Location(spark, _scratch_root(spark)).temporary_subfolder() as folder:
        token = _work_folder.set(folder)
        try:
            yield lambda rows: outer_context.run(stage, rows)
        finally:
            _work_folder.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch space and read it back to truncate its lineage.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics.
    """
    folder = staging_folder(rows.sparkSession)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_with_metrics(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Stage a DataFrame and return it with the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = [expr(f"{agg_expr} AS m{i}") for i, agg_expr in enumerate(agg_exprs)]
    staged_df = stage(rows.observe(observation, *metrics))
    values = observation.get
    return staged_df, [values[f"m{i}"] for i in range(len(agg_exprs))]


def _scratch_root(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/milekeeper"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="milekeeper-", ignore_cleanup_errors=True)
