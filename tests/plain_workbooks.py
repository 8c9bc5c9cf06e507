"""Naive reference reader for the generated exchange rate workbooks. It shares no code with the library."""

from __future__ import annotations

import contextlib
import io
import math
import re
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq


def read_workbooks(source_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the valid rows as (date, workbook ID, row number, rate), and each workbook's status and row counts."""
    quotes, summaries = [], []
    for workbook in pq.read_table(f"{source_dir}/rate_books.parquet").to_pylist():
        status, rows = _read(workbook["file_bytes"])
        quotes += [
            (rate_date, workbook["book_id"], row_number, rate)
            for row_number, rate_date, rate in rows
            if rate_date and rate is not None
        ]
        counts_by_error = Counter(
            "date" if not rate_date else "rate" if rate is None else None
            for _, rate_date, rate in rows
        )
        summaries.append(
            (
                workbook["book_id"],
                status,
                counts_by_error[None],
                counts_by_error["date"],
                counts_by_error["rate"],
            )
        )
    return quotes, summaries


def read_latest_rates(source_dir: str) -> dict[date, tuple]:
    """Return the latest quote for each date as (workbook ID, row number, rate)."""
    return {
        rate_date: tuple(quote)
        for rate_date, *quote in sorted(read_workbooks(source_dir)[0])
    }


def _read(content: bytes | None) -> tuple[str, list[tuple]]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable", []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(r'name="Sheet1"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"])
    if not sheet_match:
        return "no_sheet", []
    sheet_path = re.search(
        rf'Id="{sheet_match[1]}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = [
        _strip_tags(item)
        for item in re.findall("<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))
    ]

    sheet = {}
    for column, row, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        text = _strip_tags(re.sub("<f>.*</f>", "", body))
        is_number = text and " t=" not in attributes
        value = (
            shared_strings[int(text)]
            if 't="s"' in attributes
            else float(text) if is_number else text
        )
        sheet.setdefault(int(row), {})[column] = value
    headers = [
        (str(header).strip().lower(), column)
        for column, header in sheet.pop(1, {}).items()
    ]
    if any(
        [header for header, _ in headers].count(name) != 1
        for name in ("fecha", "tipocambio_usd_crc")
    ):
        return "bad_header", []

    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["xl/workbook.xml"]
        else date(1899, 12, 30)
    )
    date_column = dict(headers)["fecha"]
    rate_column = dict(headers)["tipocambio_usd_crc"]
    raw_rows = [
        (row_number, row.get(date_column, ""), row.get(rate_column, ""))
        for row_number, row in sheet.items()
    ]
    return "ok", [
        (row_number, _parse_date(raw_date, epoch), _parse_rate(raw_rate))
        for row_number, raw_date, raw_rate in raw_rows
        if (raw_date, raw_rate) != ("", "")
    ]


def _strip_tags(xml: str) -> str:
    return re.sub("<[^>]*>", "", xml)


def _parse_date(cell: str | float, epoch: date) -> date | None:
    if isinstance(cell, float):
        return epoch + timedelta(int(cell))
    for date_format in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
        with contextlib.suppress(ValueError):
            return datetime.strptime(cell.strip(), date_format).date()
    return None


def _parse_rate(cell: str | float) -> float | None:
    with contextlib.suppress(ValueError):
        if math.isfinite(rate := float(str(cell).replace(",", "."))):
            return rate
    return None
