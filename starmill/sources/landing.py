"""Streaming reads from a landing zone with one directory of incoming files per source table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmill.sources.deliveries import watch_folder
from starmill.sources.files import Folder
from starmill.sources.tables import DELIVERY_TABLES, SOURCE_COLUMNS, to_ddl, nan_as_null


@dataclass(frozen=True)
class LandingZone:
    """Streaming source tables: ``landing["invoices"]`` streams the rows that arrive in ``<folder>/invoices``.

    Workbooks and monthly files arrive in their raw format, and their streams list the directory whenever it changes.
    Other tables arrive as Parquet, and ``files_per_batch`` splits a backlog of those files across micro-batches.
    A stream can start before its first file arrives.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def __getitem__(self, table: str) -> DataFrame:
        if table in DELIVERY_TABLES:
            return watch_folder(self.spark, self.path(table))
        table_dir = Folder(self.spark, self.path(table)).create().path
        # The default maxFileAge would skip files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        columns = SOURCE_COLUMNS[table]
        return nan_as_null(reader.schema(to_ddl(columns)).parquet(table_dir), columns)

    def path(self, table: str) -> str:
        """Return the landing directory for a table."""
        return f"{self.folder}/{table}"
