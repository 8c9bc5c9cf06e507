"""Test reading workbooks, monthly files and source directories. The malformed files are synthetic."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmill.audits.queries import audit_rate_conflicts, validate_rate_workbooks
from starmill.operators.integrity import SchemaError
from starmill.sources.monthly_sales import (
    get_parsed_sales,
    summarize_file_status,
    get_malformed_files,
    parse_monthly_files,
)
from starmill.sources.tables import Sources
from starmill.sources.workbooks import RATE_HEADERS
from starmill.sources.xlsx import Cell, read_sheet
from starmill.star.rates import (
    get_rejected_quotes,
    get_valid_quotes,
    parse_workbook_quotes,
    summarize_workbook_status,
)
from tests import plain_workbooks
from tests.comparison import assert_rows_equal
from tests.samples import (
    RATE_SHEET_HEADERS,
    RawCell,
    create_df,
    make_monthly_summary,
    make_workbook,
)

ROW = ("2024-03-04", 510.5)
CELLS = [Cell("2024-03-04"), Cell("510.5", numeric=True)]
FORMATTED_DATE = RawCell(
    't="inlineStr"><is><r><t>2024-</t></r><r><rPr/><t>03-04</t></r><rPh><t>x</t></rPh></is>'
)


@pytest.mark.parametrize(
    "content",
    [
        make_workbook([ROW]),
        make_workbook([ROW], shared=False),
        make_workbook([ROW], addressed=False),
        make_workbook(
            [(510.5, "note", "2024-03-04")],
            titles=(" TIPOCAMBIO_usd_crc ", "Nota", "fecha"),
        ),
        make_workbook(
            [("2024-03-04", *[None] * 30, 510.5)],
            titles=("Fecha", *[None] * 30, "TipoCambio_USD_CRC"),
        ),
        make_workbook(
            [
                (
                    RawCell('t="d"><v>2024-03-04T08:00:00</v>'),
                    RawCell("><f>1021/2</f><v>510.5</v>"),
                )
            ]
        ),
        make_workbook([(FORMATTED_DATE, 510.5)]),
        make_workbook(
            [ROW, None, ("", RawCell('s="1">')), (None, None, "only a note")]
        ),
    ],
    ids=[
        "shared",
        "inline",
        "unaddressed",
        "reordered",
        "far apart",
        "formula",
        "formatted",
        "blank rows",
    ],
)
def test_read_sheet_handles_encoding_and_layout_variants(content):
    assert read_sheet(content, "Sheet1", RATE_HEADERS) == ("ok", 1900, [(2, CELLS)])


@pytest.mark.parametrize(
    ("content", "status"),
    [
        (None, "unreadable"),
        (b"Fecha;TipoCambio_USD_CRC", "unreadable"),
        (make_workbook([ROW])[:-30], "unreadable"),
        (make_workbook([ROW, (RawCell("><v>1</oops>"),)]), "unreadable"),
        (make_workbook([ROW], sheet="sheet1"), "no_sheet"),
        (make_workbook([ROW], titles=("Fecha",)), "bad_header"),
        (make_workbook([ROW], titles=(*RATE_SHEET_HEADERS, "FECHA")), "bad_header"),
        (make_workbook([RATE_SHEET_HEADERS, ROW], titles=None), "bad_header"),
    ],
    ids=[
        "null",
        "text",
        "cut off",
        "broken XML",
        "other sheet",
        "missing title",
        "doubled title",
        "titles in row 2",
    ],
)
def test_rejected_workbooks_return_no_rows(content, status):
    sheet = read_sheet(content, "Sheet1", RATE_HEADERS)
    assert (sheet.status, list(sheet.rows)) == (status, [])


def test_validates_workbook_rows_and_isolates_corrupt_workbooks(spark):
    error_cell, boolean_cell = RawCell('t="e"><v>#N/A</v>'), RawCell('t="b"><v>1</v>')
    workbooks = [
        (
            1,
            make_workbook(
                [
                    (45355.5, "520,50"),
                    None,
                    ("45355", 1),
                    (error_cell, 1),
                    ("3/4/2024", boolean_cell),
                    (45355, None),
                ]
            ),
        ),
        (2, make_workbook([(43893, 510)], in_1904=True)),
        (3, b"junk"),
        (4, make_workbook([])),
    ]
    quotes_df = parse_workbook_quotes(
        create_df(spark, "book_id bigint, file_bytes binary", workbooks).coalesce(2)
    )
    assert_rows_equal(
        get_valid_quotes(quotes_df),
        [(date(2024, 3, 4), 1, 2, 520.5), (date(2024, 3, 4), 2, 2, 510)],
    )
    assert_rows_equal(
        get_rejected_quotes(quotes_df),
        [
            (1, 4, "45355", "1", "bad_date"),
            (1, 5, "#N/A", "1", "bad_date"),
            (1, 6, "3/4/2024", "TRUE", "bad_rate"),
            (1, 7, "45355", None, "bad_rate"),
            (3, None, None, None, "unreadable"),
        ],
    )
    expected_statuses = [
        (1, "ok", 1, 2, 2),
        (2, "ok", 1, 0, 0),
        (3, "unreadable", 0, 0, 0),
        (4, "ok", 0, 0, 0),
    ]
    assert_rows_equal(summarize_workbook_status(quotes_df), expected_statuses)


def test_generated_workbooks_match_reference_reader(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    expected_quotes, expected_statuses = plain_workbooks.read_workbooks(source_dir)
    assert_rows_equal(
        get_valid_quotes(
            parse_workbook_quotes(Sources(spark, source_dir)["rate_books"])
        ),
        expected_quotes,
    )
    assert_rows_equal(validate_rate_workbooks(spark, source_dir), expected_statuses)

    quotes_by_date = defaultdict(list)
    expected_conflicts = []
    for day, *quote in expected_quotes:
        quotes_by_date[day].append(quote)
    for day, daily_quotes in quotes_by_date.items():
        rate_counts = Counter(rate for _, _, rate in daily_quotes)
        if len(rate_counts) > 1:
            modal_rate = max(sorted(rate_counts), key=rate_counts.get)
            workbook_count = len({book_id for book_id, _, _ in daily_quotes})
            expected_conflicts.append(
                (
                    day,
                    len(daily_quotes),
                    workbook_count,
                    min(rate_counts),
                    max(rate_counts),
                    modal_rate,
                    max(daily_quotes)[2],
                )
            )
    assert_rows_equal(audit_rate_conflicts(spark, source_dir), expected_conflicts)


def unpack_json_texts(spark, json_texts):
    rows = [(file_id, "outlet.json", text) for file_id, text in enumerate(json_texts)]
    return parse_monthly_files(
        create_df(spark, "file_id bigint, file_name string, json_text string", rows)
    )


def test_only_strict_json_arrays_of_periods_are_well_formed(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "{}",
        '{"anio": 2024}',
        "[",
        "[1]",
        "[null]",
        "[[]]",
        "[] x",
        "[][]",
        "[]}",
        "[{},]",
    ]
    malformed += [
        "[{'anio': 1}]",
        '[{"anio": NaN}]',
        '[{"anio": 01}]',
        '[{"ventas": ""}]',
        '[{"ventas": {}}]',
    ]
    malformed += [
        "[], []",
        '[], "anio": 2024',
        '[{"ventas": [1]}]',
        '[{"ventas": [{}]}, {"ventas": [null]}]',
    ]
    empty_cases = {
        "[]": 0,
        " [ ]\n": 0,
        '[{}, {"ventas": null}, {"ventas": []}, {"Ventas": [{}]}]': 4,
    }
    parsed_df = unpack_json_texts(spark, [*malformed, *empty_cases])
    assert_rows_equal(
        get_malformed_files(parsed_df).select("file_id", "json_text"),
        enumerate(malformed),
    )
    expected = [("bad_file", 0, 0)] * len(malformed) + [
        ("empty", period_count, 0) for period_count in empty_cases.values()
    ]
    assert_rows_equal(
        summarize_file_status(parsed_df).select("status", "period_count", "sale_count"),
        expected,
    )


def test_sale_status_uses_first_matching_rule(spark):
    sales = [
        ("A", " 2.5 ", "1e1"),
        ("", 1, 0),
        (77, 1, 1),
        (None, "x", 1),
        ("A", 1),
        ("A", "12,5", 1),
        ("A", 1, "NaN"),
    ]
    parsed_df = unpack_json_texts(
        spark,
        [
            make_monthly_summary("2024", 2.0, *sales),
            make_monthly_summary(24, 2, (None,)),
            make_monthly_summary(2024, 13, ("A", 1, 1)),
        ],
    )
    columns = [
        "file_id",
        "sale_pos",
        "year",
        "number_month",
        "item_code",
        "quantity",
        "price",
        "status",
    ]
    assert_rows_equal(
        get_parsed_sales(parsed_df).select(*columns),
        [
            (0, 0, 2024, 2, "A", 2.5, 10, "valid"),
            (0, 1, 2024, 2, "", 1, 0, "valid"),
            (0, 2, 2024, 2, "77", 1, 1, "valid"),
            (0, 3, 2024, 2, None, None, 1, "missing_value"),
            (0, 4, 2024, 2, "A", 1, None, "missing_value"),
            (0, 5, 2024, 2, "A", None, 1, "bad_number"),
            (0, 6, 2024, 2, "A", 1, None, "bad_number"),
            (1, 0, None, 2, None, None, None, "bad_period"),
            (2, 0, 2024, None, "A", 1, 1, "bad_period"),
        ],
    )


@pytest.mark.parametrize("tail", ['],"x":[1', ",[]", ',[{"anio":"x"}]]}', "]}"])
def test_rejects_trailing_text_after_json_array(spark, tail):
    rows = [(1, "a.json", make_monthly_summary(2024, 1, ("A", 1, 1)) + tail)]
    parsed_df = parse_monthly_files(
        create_df(spark, "file_id bigint, file_name string, json_text string", rows)
    )
    assert_rows_equal(
        summarize_file_status(parsed_df), [(1, "a.json", "bad_file", 0, 0, 0)]
    )


def test_non_string_item_code_preserves_raw_json_text(spark):
    raw_items = ["12.50", "1e3", "12345678.9", "-0", "7", "true"]
    sales = [
        f'{{"note": "\\"item\\": 1.0", "item" :\n{item}}}' for item in raw_items
    ] + ['{"it\\u0065m": 2.50}']
    rows = [
        (1, "a.json", f'[{{"ventas": [{", ".join(sales)}]}}]'),
        (2, "b.json", '[{"ventas": [{"item": 01}]}]'),
    ]
    parsed_df = parse_monthly_files(
        create_df(spark, "file_id bigint, file_name string, json_text string", rows)
    )
    assert_rows_equal(
        get_parsed_sales(parsed_df).select("sale_pos", "item_code"),
        enumerate([*raw_items, "2.50"]),
    )


def test_schema_check_reports_missing_columns_and_type_mismatches(shop):
    sources = shop()
    compatible_data = {
        "SLP_CODE": pa.array([1], pa.int32()),
        "slp_name": ["a"],
        "active": ["Y"],
        "u_gestor": ["b"],
        "more": [1],
    }
    pq.write_table(pa.table(compatible_data), sources.path("salespeople"))
    pq.write_table(
        pa.table({"item_code": ["P1"], "avg_price": ["cheap"]}),
        sources.path("article_prices"),
    )
    pq.write_table(pa.table({"list_name": ["ZONAS"]}), sources.path("code_lists"))
    assert_rows_equal(
        sources.check(["salespeople"])["salespeople"], [(1, "a", "Y", "b")]
    )
    with pytest.raises(SchemaError, match="avg_price is string"):
        sources.check(["article_prices"])
    with pytest.raises(
        SchemaError, match="code_lists lacks the columns list_code, code_name"
    ):
        sources.check(["partners", "code_lists"])
