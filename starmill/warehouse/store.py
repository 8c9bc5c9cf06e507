"""Write-audit-publish: atomic changes to a folder of Parquet tables.

Every write goes to a new folder, ``<table>/load=<id>``. A *release* is a small JSON manifest in
``_releases`` that lists each table's folders. A job stages its writes in a *draft*
and commits them by publishing the next release, so readers see either all of its changes or none,
and a failed job leaves only unreferenced folders.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from starmill.operators.staging import new_staging_path
from starmill.sources.files import Folder
from starmill.sources.tables import to_ddl

log = logging.getLogger(__name__)

SMALL_FOLDER_BYTES = 256 * 2**20


class ConcurrentLoadError(RuntimeError):
    """Another job published a release after this one had started."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. Writers may omit the ``optional`` columns, which then read as null."""

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


class _JsonLog:
    """An append-only log stored as consecutively numbered JSON files in one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._last = 0

    def last_number(self) -> int:
        if not self._last:
            self._last = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self._folder.find("[0-9]*.json")
                ),
                default=0,
            )
        while self._folder.exists(self._name(self._last + 1)):
            self._last += 1
        return self._last

    def get(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(number))) if number else {}

    def add(self, number: int, record: dict[str, Any]) -> None:
        self._folder.create_text(self._name(number), json.dumps(record, indent=1))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"


class Release:
    """A snapshot of the warehouse published by one job. Release 0 is the empty warehouse.

    ``marks`` holds job progress such as watermarks and batch IDs; ``counts`` holds the metrics
    reported by the publishing job, keyed by source or table.
    """

    def __init__(
        self, warehouse: Warehouse, number: int, manifest: dict[str, Any]
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.counts: dict[str, dict[str, float | None]] = manifest.get("counts", {})

    def count(self, subject: str, metric: str) -> float | None:
        """Return a metric for a source or table, or 0 if the job did not report it."""
        return self.counts.get(subject, {}).get(metric, 0)

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this release."""
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        """Read a table, with support for partition pruning. The result is empty if the table was never written."""
        return self._scan(table, self.folders.get(table.name, [])).selectExpr(
            *table.columns
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        columns = {**table.columns, "load": "string"}
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        base_path = self.warehouse.path(table.name)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders])


class Draft(Release):
    """An unpublished release. It reads its own writes, which other readers cannot see until it is published."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        manifest: dict[str, Any],
        journal: _JsonLog | None,
    ) -> None:
        super().__init__(warehouse, number, manifest)
        self.finished_steps: list[str] = manifest.get("steps", [])
        self._journal = journal

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows to a table, matching columns by name, and return the number written."""
        folders, row_count = self._write(table, df)
        self.folders.setdefault(table.name, []).extend(folders)
        return row_count

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite a table with ``df``, which may be derived from the table itself."""
        self.folders[table.name], row_count = self._write(table, df)
        return row_count

    def clear(self, *tables: Table) -> None:
        """Drop tables from the release."""
        for table in tables:
            self.folders.pop(table.name, None)

    def take_out(
        self, table: Table, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Detach the table's folders that contain a row matched by ``filter_rows``, and return all their rows.

        The caller appends the rows it wants to retain, so an update rewrites only the affected folders.
        """
        partition_cols = ["load", *table.partition_by]
        # Collects at most one row per folder of the table.
        matched_partitions = (
            filter_rows(self._scan(table, self.folders.get(table.name, [])))
            .select(*partition_cols)
            .distinct()
            .collect()
        )
        return self._detach(
            table,
            {
                "/".join(f"{column}={row[column]}" for column in partition_cols)
                for row in matched_partitions
            },
        )

    def compact(self, table: Table, small_bytes: int = SMALL_FOLDER_BYTES) -> None:
        """Compact the small folders that appends leave in each partition. Large folders are not rewritten."""
        root = Folder(self.spark, self.warehouse.path(table.name))
        partition_by_leaf = {
            leaf: leaf.partition("/")[2]
            for folder in self.folders.get(table.name, [])
            for leaf in self._leaves(table, folder)
            if root.size(leaf) < small_bytes
        }
        small_folder_counts = Counter(partition_by_leaf.values())
        leaves_to_compact = {
            leaf
            for leaf, partition in partition_by_leaf.items()
            if small_folder_counts[partition] > 1
        }
        if leaves_to_compact:
            self.report(
                table.name,
                compacted=self.append(
                    table, self._detach(table, leaves_to_compact).hint("rebalance")
                ),
            )

    def report(self, subject: str, **counts: float | None) -> None:
        """Log row counts or other metrics, and store them in the release manifest."""
        self.counts.setdefault(subject, {}).update(counts)
        log.info(
            "%s: %s",
            subject,
            ", ".join(f"{count} {metric}" for metric, count in counts.items()),
        )

    def finish_step(self, step: str) -> None:
        """Record a completed step; a journaled draft can resume from here after a crash."""
        self.finished_steps.append(step)
        if self._journal:
            self._journal.add(
                len(self.finished_steps),
                {**self._record(), "steps": self.finished_steps},
            )

    def publish(self) -> Release:
        """Commit all changes atomically and return the new release."""
        try:
            self.warehouse.releases.add(self.number, self._record())
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"release {self.number} was published by another job; run again"
            ) from error
        return self.warehouse.release(self.number)

    def new_folder(self) -> str:
        """Generate a unique name for a load folder."""
        return f"load={self.number:010d}-{uuid.uuid4().hex[:12]}"

    def _record(self) -> dict[str, Any]:
        return {"folders": self.folders, "marks": self.marks, "counts": self.counts}

    def _leaves(self, table: Table, folder: str) -> list[str]:
        """List the leaf folders of a manifest entry, which is either a whole load or one of its partitions."""
        if "/" in folder or not table.partition_by:
            return [folder]
        return Folder(self.spark, self.warehouse.path(table.name)).find(
            folder + "/*=*" * len(table.partition_by)
        )

    def _detach(self, table: Table, leaves: set[str]) -> DataFrame:
        """Remove the given leaf folders (see :meth:`_leaves`) from the manifest and return their rows."""
        affected_loads = {leaf.partition("/")[0] for leaf in leaves}
        expanded_folders = []
        for folder in self.folders.get(table.name, []):
            expanded_folders += (
                self._leaves(table, folder) if folder in affected_loads else [folder]
            )
        self.folders[table.name] = [
            folder for folder in expanded_folders if folder not in leaves
        ]
        return self._scan(table, sorted(leaves)).selectExpr(*table.columns)

    def _write(self, table: Table, df: DataFrame) -> tuple[list[str], int]:
        column_names = [
            name
            for name in table.columns
            if name in df.columns or name not in table.optional
        ]
        df = df.selectExpr(
            *[
                f"CAST({name} AS {table.columns[name]}) AS {name}"
                for name in column_names
            ]
        )
        if table.partition_by:
            # Rebalance to get a few well-sized files per partition and split skewed partitions across tasks.
            df = df.hint("rebalance", *table.partition_by)
        folder = self.new_folder()
        observation = Observation()
        writer = df.observe(observation, expr("count(1) AS rows")).write.partitionBy(
            *table.partition_by
        )
        writer.parquet(self.warehouse.path(f"{table.name}/{folder}"))
        return [folder] if (row_count := observation.get["rows"]) else [], row_count


class Warehouse:
    """A warehouse stored under one root folder. Allows one writer at a time; readers are never blocked."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.releases = _JsonLog(spark, self.path("_releases"))

    def path(self, name: str) -> str:
        """Resolve a path relative to the warehouse root."""
        return f"{self.root}/{name}"

    def release(self, number: int) -> Release:
        """Return the release with the given number."""
        return Release(self, number, self.releases.get(number))

    def current(self) -> Release:
        """Return the latest published release."""
        return self.release(self.releases.last_number())

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table)

    def draft(self, resume_key: str | None = None) -> Draft:
        """Start a draft of the next release from the current one.

        With a ``resume_key``, completed steps are journaled, and an unpublished draft with the same key
        is resumed if one exists.
        """
        current = self.current()
        number = current.number + 1
        journal = (
            _JsonLog(self.spark, self.path(f"_journal/{number:010d}-{resume_key}"))
            if resume_key
            else None
        )
        checkpoint = journal.get(journal.last_number()) if journal else None
        return Draft(
            self,
            number,
            checkpoint or {"folders": current.folders, "marks": current.marks},
            journal,
        )

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft that is published when the block exits, or discarded if it raises."""
        draft = self.draft()
        yield draft
        draft.publish()

    def unused_folders(self, releases_kept: int = 1) -> list[str]:
        """List folders not referenced by the last ``releases_kept`` releases, for a retention policy to expire."""
        latest_number = self.releases.last_number()
        retained_listings = [
            self.release(number).folders
            for number in range(
                max(latest_number - releases_kept, 0) + 1, latest_number + 1
            )
        ]
        referenced = {
            f"{table}/{folder}"
            for listing in retained_listings
            for table, folders in listing.items()
            for folder in folders
        }
        # Partition depth of each referenced load; nonzero when its partitions are listed individually.
        depth_by_load = {
            "/".join(folder.split("/")[:2]): folder.count("/") - 1
            for folder in referenced
        }
        root, unreferenced = Folder(self.spark, self.root), []
        for load in root.find("*/load=*"):
            is_in_progress = f"/load={latest_number + 1:010d}-" in load
            if load not in referenced and not is_in_progress:
                unreferenced += [
                    folder
                    for folder in root.find(load + "/*=*" * depth_by_load.get(load, 0))
                    if folder not in referenced
                ]
        return [self.path(folder) for folder in unreferenced]


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at ``root``, defaulting to a new scratch warehouse in the cluster's shared folder."""
    return Warehouse(spark, root or new_staging_path(spark, "warehouse"))


def store_table(df: DataFrame, table: Table, root: str | None = None) -> DataFrame:
    """Publish ``df`` as a table in the warehouse at ``root``, rebalanced into well-sized files, and read it back."""
    with open_warehouse(df.sparkSession, root).update() as draft:
        draft.report(table.name, rows=draft.replace(table, df.hint("rebalance")))
    return draft.read(table)
