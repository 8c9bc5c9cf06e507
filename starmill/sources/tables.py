"""Schemas, schema validation and a Parquet reader for the raw source tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.integrity import SchemaError, require_columns
from starmill.operators.staging import run_concurrently
from starmill.sources.files import Folder

_HEADER_COLUMNS = {
    "doc_entry": "bigint",
    "doc_date": "date",
    "doc_due_date": "date",
    "card_code": "string",
    "slp_code": "bigint",
    "doc_total": "double",
    "doc_total_fc": "double",
    "entered_at": "timestamp_ntz",
}
_LINE_COLUMNS = {
    "doc_entry": "bigint",
    "item_code": "string",
    "quantity": "double",
    "price": "double",
    "line_total": "double",
}

SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "partners": dict.fromkeys(
        ["card_code", "card_name", "card_type", "country", "u_zona"], "string"
    ),
    "articles": {
        "item_code": "string",
        "item_name": "string",
        "u_marca": "string",
        "on_hand": "decimal(19,6)",
        "card_code": "string",
    },
    "article_prices": {"item_code": "string", "avg_price": "decimal(19,6)"},
    "salespeople": {
        "slp_code": "bigint",
        "slp_name": "string",
        "active": "string",
        "u_gestor": "string",
    },
    "code_lists": dict.fromkeys(["list_name", "list_code", "code_name"], "string"),
    "invoices": _HEADER_COLUMNS,
    "invoice_lines": _LINE_COLUMNS,
    "credit_notes": _HEADER_COLUMNS,
    "credit_lines": _LINE_COLUMNS,
    "rate_sheet": {
        "row_no": "bigint",
        "fecha": "string",
        "tipocambio_usd_crc": "string",
    },
    "rate_books": {
        "book_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "monthly_files": {
        "file_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "json_text": "string",
    },
}
# Maps each base table to its later extract or delivery, which has the same schema.
LATER_TABLES = {
    "partners": "partners_later",
    "articles": "articles_later",
    "rate_books": "late_rate_books",
}
SOURCE_COLUMNS |= {
    later_table: SOURCE_COLUMNS[table] for table, later_table in LATER_TABLES.items()
}

MASTER_TABLES = ("partners", "articles", "article_prices", "salespeople", "code_lists")
DOCUMENT_TABLES = ("invoices", "invoice_lines", "credit_notes", "credit_lines")
DELIVERY_TABLES = ("rate_books", "late_rate_books", "monthly_files")
OPERATIONAL_TABLES = MASTER_TABLES + DOCUMENT_TABLES

# Stored types that the Parquet reader losslessly widens to each declared type.
_NARROWER_TYPES = {"bigint": ("int", "smallint", "tinyint"), "double": ("float", "int")}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def validate_schema(df: DataFrame, columns: Mapping[str, str], label: str) -> DataFrame:
    """Check that ``df`` has the expected columns (case-insensitive) with compatible types, and return it."""
    actual_types = dict(
        require_columns(df.toDF(*map(str.lower, df.columns)), columns, label).dtypes
    )
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in columns.items()
        if actual_types[name] != expected_type
        and actual_types[name] not in _NARROWER_TYPES.get(expected_type, ())
    ]
    if mismatches:
        raise SchemaError(f"{label}: {'; '.join(mismatches)}")
    return df


def nan_as_null(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace NaN with null in double columns, since the sources use NaN for missing values."""
    if "double" not in columns.values():
        return df
    return df.selectExpr(
        *[
            f"nanvl({name}, NULL) AS {name}" if data_type == "double" else name
            for name, data_type in columns.items()
        ]
    )


class Sources:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per source table.

    ``sources["invoices"]`` reads a table with its declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        # Reuse the DataFrame and its cached file listing, so all steps of a job see the same files.
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def with_tables(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        sources = Sources(self.spark, self.folder)
        sources._tables = {**self._tables, **overrides}
        return sources

    def path(self, table: str) -> str:
        """Return the Parquet path for a table."""
        return f"{self.folder}/{table}.parquet"

    def as_stored(self, table: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(table))

    def check(self, tables: Iterable[str]) -> Sources:
        """Validate the tables' files against their declared schemas, raising :class:`SchemaError` on a mismatch."""
        run_concurrently(
            self.spark, *[partial(self._check_table, table) for table in tables]
        )
        return self

    def fingerprint(self, tables: Iterable[str]) -> str:
        """Return a short hash of the source path and each table's modification time and size, for change detection."""
        folder = Folder(self.spark, self.folder)
        file_stats = [
            (folder.modified(f"{table}.parquet"), folder.size(f"{table}.parquet"))
            for table in tables
        ]
        return hashlib.sha256(repr((folder.path, file_stats)).encode()).hexdigest()[:16]

    def _read(self, table: str) -> DataFrame:
        columns = SOURCE_COLUMNS[table]
        df = nan_as_null(
            self.spark.read.schema(to_ddl(columns)).parquet(self.path(table)), columns
        )
        if table in DELIVERY_TABLES:
            # Delivered files are small but slow to parse, so size-based partitioning can leave cores idle.
            parallelism = self.spark.sparkContext.defaultParallelism
            if df.rdd.getNumPartitions() < parallelism:
                return df.repartition(parallelism, next(iter(columns)))
        return df

    def _check_table(self, table: str) -> None:
        validate_schema(self.as_stored(table), SOURCE_COLUMNS[table], table)
