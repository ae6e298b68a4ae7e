"""A directory-based table store with atomic multi-table commits.

Every write goes to a new directory. Publishing commits a release: a small manifest listing the
directories that make up each table. Readers use the latest release, so an interrupted job leaves
the previous state intact and is safe to rerun. Data is never overwritten or deleted;
`superseded_folders` lists the directories that a retention job can expire.

CSV exports are for consumers that do not read manifests, so after publishing they are moved to the
fixed path `<folder>/<table>`. The previous export is archived in `_exports`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from functools import partial
from hashlib import sha256
from typing import Any
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from milekeeper.schema import to_ddl
from milekeeper.session import run_concurrently
from milekeeper.sources.csv import read_typed_csv, write_csv
from milekeeper.sources.files import Location
from milekeeper.sources.scratch import scratch_folder

UNPARTITIONED = "whole"
_PARTITION_COLUMN = "part"
_EXPORTS = "_exports"
_COMPACT_EVERY = 32
_RELEASE_FOLDER_PATTERN = re.compile(r"(?P<release>\d{8})-[0-9a-f]{12}")


class Store:
    """A snapshot of the latest release in `folder`, plus any writes made through this instance."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Location(spark, folder).absolute()
        self.release = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, dict] = {}

        names = Location(spark, f"{self.folder}/_releases").names()
        if manifest_names := [name for name in names if name.endswith(".json")]:
            self.release = int(manifest_names[-1].removesuffix(".json"))
            manifest = json.loads(self._release_file(self.release).read_text())
            self.notes = manifest["notes"]
            self._tables = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def parts(self, table: str) -> list[str]:
        """Return a table's partition names, or an empty list if the table does not exist."""
        return list(self._paths(table))

    def is_whole(self, table: str) -> bool:
        """Return whether the table was written or attached without named partitions."""
        return UNPARTITIONED in self._paths(table)

    def folders(self, table: str, parts: Iterable[str] | None = None) -> list[str]:
        """Return the directories of a table, or of the requested partitions that exist."""
        if table not in self:
            raise FileNotFoundError(f"{self.folder} has no published table {table}")
        paths = self._paths(table)
        names = paths if parts is None else [name for name in parts if name in paths]
        folders = [self._resolve(paths[name]) for name in names]
        return [self._resolve(table)] if self._is_installed(table) else folders

    def version(self, *tables: str) -> str:
        """Return a version hash that changes on any write to the given tables."""
        return sha256(
            json.dumps([self._paths(table) for table in tables]).encode()
        ).hexdigest()[:16]

    def pattern(self, table: str) -> str:
        """Return a Hadoop glob that matches all of a table's directories."""
        paths = list(self._paths(table).values())
        return self._resolve(
            paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
        )

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a full table, or only the requested partitions that exist."""
        folders = self.folders(table, parts)
        entry = self._tables[table]
        if not folders:
            null_exprs = [
                f"cast(NULL AS {type_}) AS `{name}`"
                for name, type_ in entry["types"].items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        if entry["format"] == "csv":
            return read_typed_csv(self.spark, folders, entry["types"])
        reader = self.spark.read.schema(to_ddl(entry["types"]))
        return reader.option("recursiveFileLookup", True).parquet(*folders)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table with `rows`, stored as Parquet, and read it back."""
        path = self._new_path(table)
        rows.write.parquet(self._resolve(path))
        self._record(table, rows, {UNPARTITIONED: path})
        return self.read(table)

    def write_all(self, **tables: DataFrame) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.write, *table) for table in tables.items()]
        )

    def write_csv(self, table: str, rows: DataFrame) -> int:
        """Replace a table with `rows`, stored as CSV with a header, and return the row count."""
        path = self._new_path(_EXPORTS)
        observation = Observation()
        write_csv(
            rows.observe(observation, expr("count(*) AS records")), self._resolve(path)
        )
        self._record(table, rows, {UNPARTITIONED: path}, "csv")
        return observation.get["records"]

    def write_part(self, table: str, rows: DataFrame, part: str) -> DataFrame:
        """Add or replace one named partition and read it back."""
        path = self._new_path(table)
        rows.write.parquet(self._resolve(path))
        self._record(table, rows, self._paths(table) | {part: path})
        return self.read(table, [part])

    def write_parts(self, table: str, rows: DataFrame, part: Column) -> list[str]:
        """Add or replace the partitions present in `rows` and return their names.

        `part` computes each row's partition name. Other partitions are unchanged. Each task writes
        one file per partition value it holds, so apply `repartition_for_write` first.
        """
        path = self._new_path(table)
        rows.withColumn(_PARTITION_COLUMN, part).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(self._resolve(path))
        partition_paths = self._partitions(path, _PARTITION_COLUMN)
        self._record(table, rows, self._paths(table) | partition_paths)
        return list(partition_paths)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and read them back. Call at most once per table per release."""
        appended_df = self.write_part(table, rows, part=str(self.release + 1))
        self._compact(table)
        return appended_df

    def append_split(self, tables: Sequence[str], rows: DataFrame, by: str) -> None:
        """Append each row to the table named in its `by` column, in a single pass."""
        path = self._new_path("_".join(tables))
        rows.write.partitionBy(by).parquet(self._resolve(path))
        partition_paths = self._partitions(path, by)
        for table in tables:
            new_parts = (
                {str(self.release + 1): partition_paths[table]}
                if table in partition_paths
                else {}
            )
            self._record(table, rows.drop(by), self._paths(table) | new_parts)
            self._compact(table)

    def write_model(self, name: str, model: PipelineModel) -> None:
        """Replace a fitted model, so that it is published together with its scores and metrics."""
        path = self._new_path(name)
        model.save(self._resolve(path))
        self._tables[name] = {"format": "model", "parts": {UNPARTITIONED: path}}

    def read_model(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.folders(name)[0])

    def attach(self, table: str, path: str) -> None:
        """Register existing Parquet data as an external table. Its files are never modified."""
        location = Location(self.spark, path).absolute()
        self._record(
            table, self.spark.read.parquet(location), {UNPARTITIONED: location}
        )

    def detach(self, table: str, part: str | None = None) -> None:
        """Remove a table or partition from the next release without deleting its files."""
        if part is None:
            self._tables.pop(table, None)
        else:
            self._paths(table).pop(part, None)

    def split_off(self, table: str, name: str) -> DataFrame:
        """Remove the partition and column called `name` from a table, and return that partition.

        Use this for rows that were written with the table only to avoid a second pass.
        """
        rows = self.read(table, [name])
        self.detach(table, name)
        del self._tables[table]["types"][name]
        return rows

    def publish(self, **notes: Any) -> None:
        """Commit all writes atomically, saving `notes` as metadata for subsequent jobs.

        Raises `FileExistsError` if another job has published since this one opened the store.
        """
        manifest = {"notes": self.notes | notes, "tables": self._tables}
        self._release_file(self.release + 1).create_text(json.dumps(manifest, indent=1))
        self.release, self.notes = self.release + 1, manifest["notes"]
        self.install_exports()

    def install_exports(self) -> None:
        """Move published CSV exports to their fixed paths. Call again after an interruption."""
        for table, entry in self._tables.items():
            if entry["format"] == "csv" and not self._is_installed(table):
                target = self._location(table)
                if target.exists():
                    target.move_to(
                        self._location(self._new_path(_EXPORTS, self.release))
                    )
                self._location(entry["parts"][UNPARTITIONED]).move_to(target)

    def superseded_folders(self) -> list[str]:
        """List directories from older releases or failed runs that this release does not use."""
        referenced_paths = {
            "/".join(path.split("/")[:2])
            for entry in self._tables.values()
            for path in entry["parts"].values()
        }
        candidate_paths = [
            f"{parent}/{name}"
            for parent in Location(self.spark, self.folder).names()
            for name in Location(self.spark, self._resolve(parent)).names()
            if (match := _RELEASE_FOLDER_PATTERN.fullmatch(name))
            and int(match["release"]) <= self.release
        ]
        return [
            self._resolve(path)
            for path in candidate_paths
            if path not in referenced_paths
        ]

    def _compact(self, table: str) -> None:
        """Compact recent appends to keep small files from accumulating.

        Every 32nd release merges the last 32 appends, every 1,024th the last 1,024, and so on.
        This limits write amplification to a few rewrites per row.
        """
        release, span = self.release + 1, 1
        while release % (span * _COMPACT_EVERY) == 0:
            span *= _COMPACT_EVERY
        recent_parts = [
            part for part in self.parts(table) if int(part) > release - span
        ]
        if len(recent_parts) > 1:
            rows = self.read(table, recent_parts)
            for part in recent_parts:
                del self._paths(table)[part]
            self.write_part(table, rows, str(release))

    def _record(
        self, table: str, rows: DataFrame, parts: dict, format_: str = "parquet"
    ) -> None:
        self._tables[table] = {
            "format": format_,
            "types": dict(rows.dtypes),
            "parts": parts,
        }

    def _partitions(self, path: str, column: str) -> dict[str, str]:
        """Map each partition value under `path` to its subdirectory."""
        names = Location(self.spark, self._resolve(path)).names()
        prefix = f"{column}="
        return {
            n.removeprefix(prefix): f"{path}/{n}" for n in names if n.startswith(prefix)
        }

    def _paths(self, table: str) -> dict[str, str]:
        return self._tables[table]["parts"] if table in self else {}

    def _is_installed(self, table: str) -> bool:
        entry = self._tables[table]
        return (
            entry["format"] == "csv"
            and not self._location(entry["parts"][UNPARTITIONED]).exists()
        )

    def _new_path(self, parent: str, release: int | None = None) -> str:
        return f"{parent}/{release or self.release + 1:08d}-{uuid4().hex[:12]}"

    def _location(self, path: str) -> Location:
        return Location(self.spark, self._resolve(path))

    def _resolve(self, path: str) -> str:
        """Return the absolute path. Managed data uses relative paths so the store can be moved."""
        return path if ":/" in path else f"{self.folder}/{path}"

    def _release_file(self, release: int) -> Location:
        return Location(self.spark, f"{self.folder}/_releases/{release:08d}.json")


def output_store(spark: SparkSession, folder: str | None = None) -> Store:
    """Open the store in `folder`, or a new one in scratch space if `folder` is omitted."""
    return Store(spark, folder or scratch_folder(spark, "output"))


def publish_table(table: str, rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Publish a single table and return a DataFrame backed by the written files."""
    store = output_store(rows.sparkSession, folder)
    written_df = store.write(table, rows)
    store.publish()
    return written_df
