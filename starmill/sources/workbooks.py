"""Reader for exchange-rate workbooks. Files are parsed in parallel on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.sources import xlsx

# Expected sheet name and column headers in the rate workbooks sent by branches.
RATE_SHEET_NAME = "Sheet1"
RATE_HEADERS = ("fecha", "tipocambio_usd_crc")

_ROWS_PER_BATCH = 50_000
_CELLS_SCHEMA = pa.schema(
    {
        "book_id": pa.int64(),
        "status": pa.string(),
        "row_no": pa.int64(),
        "fecha": pa.string(),
        "serial_base_year": pa.int32(),
        "tipocambio_usd_crc": pa.string(),
    }
)

# Serialize the parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbook_cells(
    workbooks_df: DataFrame, sheet_name: str = RATE_SHEET_NAME
) -> DataFrame:
    """Read the raw date and rate cells from each workbook.

    Each workbook also emits one row with a null ``row_no``, so rejected and empty workbooks still
    report a ``status``. ``serial_base_year`` is 1900 or 1904 when ``fecha`` is an Excel serial date.
    """

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=_CELLS_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for book_id, content in zip(
                batch["book_id"].to_pylist(), batch["file_bytes"]
            ):
                sheet = xlsx.read_sheet(content.as_py(), sheet_name, RATE_HEADERS)
                rows.append((book_id, sheet.status, None, None, None, None))
                rows.extend(
                    (
                        book_id,
                        sheet.status,
                        row_no,
                        date.text,
                        sheet.base_year if date.numeric else None,
                        rate.text,
                    )
                    for row_no, (date, rate) in sheet.rows
                )
                if len(rows) >= _ROWS_PER_BATCH:
                    yield to_record_batch(rows)
                    rows = []
        if rows:
            yield to_record_batch(rows)

    return workbooks_df.select("book_id", "file_bytes").mapInArrow(
        parse_batches, from_arrow_schema(_CELLS_SCHEMA)
    )
