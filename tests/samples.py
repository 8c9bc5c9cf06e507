"""Test data builders for source rows and files. All names, amounts and data errors are synthetic."""

from __future__ import annotations

import io
import json
import math
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.sources.tables import SOURCE_COLUMNS
from starmill.warehouse.store import Release, Warehouse
from starmill.warehouse.tables import FACT_SALES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,6)": pa.decimal128(19, 6),
}
RATE_SHEET_HEADERS = ("Fecha", "TipoCambio_USD_CRC")
ARRIVAL_TIME = datetime(2024, 11, 1)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(
        _to_arrow_table(to_arrow_schema(StructType.fromDDL(schema)), rows), schema
    )


def write_table(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in SOURCE_COLUMNS[table].items()
        }
    )
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_sources(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SOURCE_COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_header(
    doc_entry: int,
    day: str | None,
    customer="C1",
    salesperson=10,
    usd=999.0,
    entered: str | None = None,
) -> tuple:
    """Build an invoice or credit note header due 30 days after ``day``. ``entered`` defaults to ``day``."""
    doc_date = day and date.fromisoformat(day)
    due_date = doc_date and doc_date + timedelta(30)
    return (
        doc_entry,
        doc_date,
        due_date,
        customer,
        salesperson,
        999.0,
        usd,
        datetime.fromisoformat(entered or day),
    )


def make_monthly_summary(year: int, month: int, *sales: tuple) -> str:
    """Build the JSON summary for one month. Each sale is an (item, quantity, price) tuple."""
    records = [dict(zip(("item", "cantidad", "precio"), sale)) for sale in sales]
    return json.dumps([{"anio": year, "mes": month, "ventas": records}])


class RawCell(str):
    """Raw workbook cell XML, inserted verbatim after ``<c r="A1"``."""


def make_workbook(
    rows: Sequence[Sequence | None],
    titles: Sequence[str | None] = RATE_SHEET_HEADERS,
    sheet: str = "Sheet1",
    shared: bool = True,
    in_1904: bool = False,
    addressed: bool = True,
) -> bytes:
    """Build an ``.xlsx`` file with the header and rows on its second sheet. ``None`` skips a row or a cell."""
    shared_strings: list[str] = []

    def render_cell(value: object, address: str) -> str:
        tag_start = f'<c r="{address}"' if addressed else "<c"
        if isinstance(value, RawCell):
            return f"{tag_start} {value}</c>"
        if not isinstance(value, str):
            return f"{tag_start}><v>{value!r}</v></c>"
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'{tag_start} t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'{tag_start} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def to_column_letters(column: int) -> str:
        return (to_column_letters(column // 26 - 1) if column >= 26 else "") + chr(
            ord("A") + column % 26
        )

    rows_xml = "".join(
        (f'<row r="{row_no}">' if addressed else "<row>")
        + "".join(
            render_cell(value, f"{to_column_letters(column)}{row_no}")
            for column, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_no, row in enumerate([titles, *rows], start=1)
        if row is not None
    )
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        elements = [
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "notes.xml"),
            ("worksheet", "/xl/rates.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><workbookPr date1904="{in_1904:d}"/><sheets>'
        f'<sheet name="Notes" sheetId="1" r:id="r0"/><sheet name="{sheet}" sheetId="2" r:id="r1"/></sheets></workbook>',
        "xl/notes.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/rates.xml": f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


SHOP_SUMMARY = """[
  {"anio": 2024, "mes": 2, "ventas": [
    {"item": "P1", "cantidad": 3, "precio": 10},
    {"item": "N1", "cantidad": 2.5, "precio": 8},
    {"item": "N1", "cantidad": 1, "precio": "4"},
    {"item": "N2", "cantidad": 1},
    {"cantidad": 1, "precio": 1}]},
  {"anio": 2024, "mes": 1, "ventas": [{"item": "P2", "cantidad": 1, "precio": 2}]},
  {"anio": 2024, "mes": 3, "ventas": [{"item": "N3", "cantidad": 1, "precio": 7}]},
  {"anio": 2024, "mes": 4}
]"""

# A sample dataset small enough to verify by hand, with one example of each business rule.
SHOP = {
    "rate_sheet": [
        (1, "2024-01-02", "520,50"),
        (2, "2024-01-15", "510"),
        (3, "2024-02-29", "500.25"),
        (4, "2024-10-01", "505"),
        (5, "sin fecha", "515"),
        (6, "2024-03-01", None),
    ],
    "partners": [
        ("C1", "Alfa", "C", "CR", "1"),
        ("C2", "Beta", "C", None, "9"),
        ("C3", "Gamma", None, "CR", "1"),
        ("S1", "Delta", "S", "US", "1"),
    ],
    "code_lists": [("ZONAS", "1", "Norte"), ("MARCAS", "M1", "Uno")],
    "articles": [
        ("P1", "Tornillo", "M1", Decimal("7.9"), "S1"),
        ("P2", "Tuerca", "M9", Decimal("-2.7"), None),
    ],
    "article_prices": [("P1", Decimal("20.01")), ("P1", Decimal(0)), ("P1", None)],
    "salespeople": [(10, "Vendedor A", "Y", "G1"), (20, "Vendedor B", "N", "G2")],
    "invoices": [
        make_header(1, "2024-01-02"),
        make_header(2, "2024-01-15", "C2"),
        make_header(3, "2024-01-15", salesperson=20),
        make_header(4, "2024-01-03"),
        make_header(5, "2024-01-02", "S1"),
        make_header(6, "2024-01-02"),
    ],
    "invoice_lines": [
        (1, "P1", 2, 10, 18),
        (1, "P1", 2, 10, 18),
        (1, "PX", 1, 5, 5),
        (2, "P2", 1.5, 4, 6),
        (2, "P1", None, 4, None),
        (3, "P1", 1, 10, 10),
        (4, "P1", 1, 10, 10),
        (5, "P1", 1, 10, 10),
        (9, "P1", 1, 10, 10),
    ],
    "credit_notes": [make_header(1, "2024-02-29")],
    "credit_lines": [(1, "P1", 1, 10, 10)],
    "monthly_files": [(1, "outlet.json", ARRIVAL_TIME, SHOP_SUMMARY)],
}
# Expected fact rows for SHOP: time, customer, product and salesperson IDs, quantity, price, CRC and USD amounts.
DOCUMENT_FACTS = [
    (1, 1, 1, 1, 2, 10, 10410, 20),
    (1, 1, 1, 1, 2, 10, 10410, 20),
    (2, 2, 2, 1, 1.5, 4, 3060, 6),
    (2, 2, 1, 1, None, 4, None, None),
    (3, 1, 1, 1, -1, 10, -5002.5, -10),
]
SUMMARY_FACTS = [
    (3, 3, 1, 2, 3, 10, 15007.5, 30),
    (3, 3, 3, 2, 2, 8, 10005, 20),
    (3, 3, 3, 2, 1, 4, 2001, 4),
    (1, 3, 2, 2, 1, 2, 1041, 2),
]


def select_facts(store: Release | Warehouse) -> DataFrame:
    """Return the four dimension keys and four measures of the sales fact table."""
    return store.read(FACT_SALES).drop(*FACT_SALES.optional, *FACT_SALES.partition_by)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random sources with ties, nulls, NaNs, near-duplicate codes, cycles and hot keys (a third of rows)."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt(value: object, *bad_values: object) -> object:
        return choice(bad_values) if rng.random() < 0.08 else value

    def sample_skewed(values: Sequence) -> object:
        return values[0] if rng.random() < 1 / 3 else choice(values)

    # U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
    items = [f"A-{n}" for n in range(30)] + ["a-1", "A 1", "", "Ñ", "～", "\U0001f600"]
    customers = [f"C-{n}" for n in range(25)] + ["c-1", "NA", "DUMMY_JSON"]
    names = [
        "Ferretería Álamo",
        "FERRETERIA ALAMO.",
        "Ferreteria Alamos",
        "Fereteria Alamos",
        "Fereteria Alamoz",
    ]
    names += ["Sol", None, " "]
    days = [date(2023, 1, 1) + timedelta(rng.randrange(1096)) for _ in range(45)]
    days += [date(2024, 2, 1), date(2024, 2, 29), date(2024, 3, 1), date(2025, 12, 31)]
    doc_entries = [*range(1, 200), -4097, -3, 4095, 4096, 4098, 5_000_000_000]

    def generate_headers(count: int) -> list[tuple]:
        rows = []
        for doc_entry in [1, *rng.sample(doc_entries[1:], count)]:
            day = choice(days)
            due_date = maybe_corrupt(
                day + timedelta(choice([0, 1, 30, 400, -5])), None, date(2099, 12, 31)
            )
            entered = datetime.combine(day, datetime.min.time()) + timedelta(
                hours=choice([0, 6, 168, 2000])
            )
            doc_date = maybe_corrupt(
                day, None, date(2000, 1, 1), date(2096, 2, 29), day + timedelta(1)
            )
            customer = maybe_corrupt(sample_skewed(customers), None, " C-2", "C 3", "X")
            total = maybe_corrupt(choice([10.0, 12.5, 40.0]), None, math.nan, 0.0, -0.0)
            rows.append(
                (
                    doc_entry,
                    doc_date,
                    due_date,
                    customer,
                    maybe_corrupt(rng.randrange(-1, 12), None, 99),
                    1.0,
                    total,
                    entered,
                )
            )
        return rows

    def generate_lines(count: int) -> list[tuple]:
        return [
            (
                sample_skewed(doc_entries),
                maybe_corrupt(sample_skewed(items), None, "a 2", "A3", "R-1"),
                maybe_corrupt(
                    choice([1.0, 2.0, 0.1, 2.5, 7.0]), None, math.nan, 0.0, -0.0, -3.0
                ),
                maybe_corrupt(
                    choice([10.0, 12.5, 9.99]),
                    None,
                    math.nan,
                    0.0,
                    40.0,
                    2.5,
                    1250.0,
                    0.1,
                ),
                maybe_corrupt(choice([10.0, 12.5]), None, math.nan),
            )
            for _ in range(count)
        ]

    def generate_period() -> dict:
        sales = [
            {
                "item": maybe_corrupt(
                    sample_skewed([*items, "W-1", "W-2 "]), None, 77, True
                ),
                "cantidad": maybe_corrupt(
                    choice([1, 2.75, -0.5, "3", " 1e1 "]), None, "1,5", "NaN", "", [1]
                ),
                "precio": maybe_corrupt(
                    choice([1.005, 2.675, 10, "007.50"]), None, "5d", "1e999", False
                ),
            }
            for _ in range(rng.randrange(12))
        ]
        year = maybe_corrupt(choice([2023, "2024", 2025.0]), 24, None)
        month = maybe_corrupt(rng.randint(1, 12), 0, 13, "marzo", 1.5)
        return {
            "anio": year,
            "mes": month,
            "ventas": maybe_corrupt(sales, None),
            "extra": {"ventas": 1},
        }

    payloads = [
        json.dumps(
            [generate_period() for _ in range(rng.randrange(6))],
            indent=choice([None, 1]),
        )
        for _ in range(25)
    ]
    payloads += [
        None,
        "",
        "null",
        "[1]",
        "[null]",
        "{}",
        "[] x",
        '[{"ventas": {}}]',
        '[{"ventas": [null]}]',
    ]
    payloads += [payloads[0], payloads[1][:-1]]
    rng.shuffle(payloads)
    invoices = generate_headers(180)
    invoice_lines = generate_lines(900)
    base_lines = [
        ("A-1", 1.0, None, 1.0),
        ("A-2", math.nan, 2.0, 1.0),
        ("A-2", 0.0, 2.0, 1.0),
    ]
    variants = [
        base_lines,
        base_lines[::-1],
        [base_lines[0], ("A-2", None, 2.0, 5.0), ("A-2", -0.0, 2.0, 5.0)],
        [("A-1", None, 1.0, 1.0), *base_lines[1:]],
        [*base_lines, base_lines[0], base_lines[0]],
        [*base_lines, base_lines[1], base_lines[1]],
    ]
    for doc_entry, variant in enumerate(variants, start=300):
        invoices.append(make_header(doc_entry, "2024-02-29", "C-0", 1))
        invoice_lines += [(doc_entry, *line) for line in variant]
    managers = [
        None,
        "S1",
        "S2",
        "S3",
        "S1",
        "S4",
        "S0",
        "S5",
        "S6",
        "S7",
        "",
        "nobody",
        "twin",
    ]
    stock_levels = [None, Decimal("-0.9"), Decimal("7.9"), Decimal(2**31 - 1)]
    costs = [
        None,
        Decimal(0),
        Decimal("10.005"),
        Decimal("-2.675"),
        Decimal("3.333333"),
    ]

    def generate_partner(code: str) -> tuple:
        name = choice(names)
        card_type = (
            "C" if code in ("C-0", "DUMMY_JSON") else maybe_corrupt("C", "c", "S", None)
        )
        return (
            code,
            name,
            card_type,
            choice(["CR", "cr", "", "NA", None]),
            choice([*"012349", None]),
        )

    def generate_rate_row(row_no: int, day: date) -> tuple:
        raw_date = maybe_corrupt(
            choice([f"{day}", f" {day} 8:05:00", f"{day.month}/{day.day}/{day.year}"]),
            None,
            "2024-02-30",
        )
        return (
            row_no,
            raw_date,
            maybe_corrupt(
                choice(["510,25", "512.5 ", "5.1e2"]),
                None,
                "nan",
                "0",
                "-3",
                "1.512,40",
            ),
        )

    def generate_rate_workbook(file_no: int) -> tuple:
        rates = [
            (str(choice(days) + timedelta(choice([0, 1]))), choice([510.25, "511"]))
            for _ in range(30)
        ]
        return file_no, "rates.xlsx", ARRIVAL_TIME, make_workbook(rates)

    tables = {
        "code_lists": [
            (list_name, str(code), name)
            for list_name in ("ZONAS", "MARCAS")
            for code, name in enumerate(
                [f"{list_name} uno", f"{list_name} uno", f"{list_name} UNO", "", None]
            )
        ],
        "partners": [generate_partner(code) for code in customers],
        "articles": [
            (
                code,
                choice(names),
                choice([*"012349", None]),
                choice(stock_levels),
                choice([None, "C-1", "P-9"]),
            )
            for code in items
        ],
        "article_prices": [
            (sample_skewed([*items, "R-1"]), choice(costs)) for _ in range(70)
        ],
        "salespeople": [
            (
                code,
                "twin" if code > 8 else f"S{code}",
                choice("NyY") if code in (2, 5) else "Y",
                manager,
            )
            for code, manager in enumerate(managers, start=-1)
        ],
        "rate_sheet": [
            generate_rate_row(row_no, day)
            for row_no, day in enumerate(days + rng.sample(days, 20), start=-3)
        ],
        "invoices": invoices,
        "invoice_lines": invoice_lines,
        "credit_notes": generate_headers(120),
        "credit_lines": generate_lines(300),
        "monthly_files": [
            (n * 7 - 20, f"outlet {n % 9}/ñ.json", ARRIVAL_TIME, payload)
            for n, payload in enumerate(payloads)
        ],
        "rate_books": [
            *map(generate_rate_workbook, range(4)),
            (9, "rates.xlsx", ARRIVAL_TIME, None),
        ],
    }
    return tables | {
        "partners_later": [
            *[
                choice([row, generate_partner(row[0])])
                for row in tables["partners"][2:]
            ],
            generate_partner("X"),
        ],
        "articles_later": [
            *[
                choice([row, (row[0], choice(names), "1", choice(stock_levels), None)])
                for row in tables["articles"][2:]
            ],
            ("R-1", None, None, None, None),
        ],
        "late_rate_books": [*map(generate_rate_workbook, range(2))],
    }


def _to_arrow_table(schema: pa.Schema, rows: Sequence[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
