"""Synthetic source rows and hand-calculated expected results for each report and audit.

Each example overrides some ``SHOP`` tables and includes rows on both sides of every boundary in the query's definition.
"""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from tests.samples import ARRIVAL_TIME, SHOP, make_header, make_monthly_summary

day = date.fromisoformat


class Example(NamedTuple):
    """Source tables and the expected result rows after filtering by the ``shown`` predicate."""

    tables: dict[str, list[tuple]]
    rows: list[tuple]
    shown: str = "true"


class Sale(NamedTuple):
    """A single-line document: an invoice, or a credit note if the quantity is negative."""

    posted: str
    quantity: float
    price: float | None = 1
    item: str = "P1"
    customer: str = "C1"
    salesperson: int = 10


def make_rate_tables(*quotes: tuple[str, float]) -> dict[str, list[tuple]]:
    return {
        "rate_sheet": [
            (row_number, rate_date, str(rate))
            for row_number, (rate_date, rate) in enumerate(quotes)
        ]
    }


def make_sales_tables(*sales: Sale) -> dict[str, list[tuple]]:
    """Build header and line tables for the given sales, with an exchange rate of 500 on each posting date."""
    tables = {
        name: []
        for name in (
            "invoices",
            "invoice_lines",
            "credit_notes",
            "credit_lines",
            "monthly_files",
        )
    }
    for entry, sale in enumerate(sales, start=1):
        header_table, line_table = (
            ("credit_notes", "credit_lines")
            if sale.quantity < 0
            else ("invoices", "invoice_lines")
        )
        tables[header_table].append(
            make_header(entry, sale.posted, sale.customer, sale.salesperson)
        )
        tables[line_table].append(
            (entry, sale.item, abs(sale.quantity), sale.price, None)
        )
    return tables | make_rate_tables(*[(sale.posted, 500) for sale in sales])


def items(*codes: str) -> dict[str, list[tuple]]:
    return {"articles": [(code, None, "M1", None, None) for code in codes]}


def make_monthly_file_tables(*contents: str) -> dict[str, list[tuple]]:
    return {
        "monthly_files": [
            (file_id, f"{file_id}.json", ARRIVAL_TIME, content)
            for file_id, content in enumerate(contents, start=1)
        ]
    }


def make_header_with_due_date(
    entry: int, posted: str, due: str | None, usd: float | None, customer: str = "C1"
) -> tuple:
    return entry, day(posted), due and day(due), customer, 10, None, usd, ARRIVAL_TIME


REPORTS = {
    "sales_cube": Example(
        make_sales_tables(
            Sale("2024-01-02", 1),
            Sale("2024-01-02", 2, item="P2"),
            Sale("2024-01-02", 4, customer="C2"),
        )
        | make_monthly_file_tables(make_monthly_summary(2024, 1, ("P1", 8, 1))),
        [
            (year, country, brand, fact_count, customer_count, usd, usd * 500)
            for year in (2024, None)
            for country, brand, fact_count, customer_count, usd in [
                ("CR", "Uno", 1, 1, 1),
                ("CR", "Sin Marca", 1, 1, 2),
                ("NA", "Uno", 1, 1, 4),
                ("XXX", "Uno", 1, 1, 8),
                ("CR", None, 2, 1, 3),
                ("NA", None, 1, 1, 4),
                ("XXX", None, 1, 1, 8),
                (None, "Uno", 3, 3, 13),
                (None, "Sin Marca", 1, 1, 2),
                (None, None, 4, 3, 15),
            ]
        ],
    ),
    "top_products_by_zone": Example(
        make_sales_tables(
            *[
                Sale("2024-03-31", 1 + (code == "k"), item=code)
                for code in "abcdefghijk"
            ],
            Sale("2024-04-01", -1, 3, "j"),
        )
        | items(*"abcdefghijk"),
        [
            (2024, 1, "Norte", 1, "k", None, 2, 2),
            (2024, 2, "Norte", 1, "j", None, -1, -3),
        ]
        + [
            (2024, 1, "Norte", rank, code, None, 1, 1)
            for rank, code in enumerate("abcdefghi", start=2)
        ],
    ),
    "brand_growth_year_over_year": Example(
        make_sales_tables(
            Sale("2023-11-30", 10),
            Sale("2024-01-01", -4),
            Sale("2024-11-01", 15),
            Sale("2025-01-31", 2),
        ),
        [
            ("Uno", 2023, 11, 10, 10, None, None),
            ("Uno", 2023, 12, 0, 10, None, None),
            ("Uno", 2024, 1, -4, -4, None, None),
        ]
        + [("Uno", 2024, month, 0, -4, None, None) for month in range(2, 11)]
        + [
            ("Uno", 2024, 11, 15, 11, 10, 0.5),
            ("Uno", 2024, 12, 0, 11, 0, None),
            ("Uno", 2025, 1, 2, 2, -4, None),
        ],
    ),
    "price_volume_variance": Example(
        make_sales_tables(
            Sale("2023-12-31", 9, 9, "new"),
            Sale("2024-01-01", 10, 2, "both"),
            Sale("2024-12-31", 1, 7, "lost"),
            Sale("2025-01-01", 15, 3, "both"),
            Sale("2025-06-01", -1, 7, "lost"),
            Sale("2025-06-01", 4, None, "both"),
            Sale("2025-12-31", 1, 5, "new"),
        )
        | items("both", "lost", "new"),
        [("Uno", 27, 50, 15, 10, 5, 7)],
    ),
    "rank_salespeople": Example(
        make_sales_tables(
            *[
                Sale("2024-01-02", usd, salesperson=code)
                for code, usd in enumerate([4, 4, 2, -1])
            ]
        )
        | {
            "salespeople": [
                (0, "a", "Y", None),
                (1, "b", "Y", None),
                (2, "c", "Y", None),
                (3, "d", "Y", ""),
            ]
        },
        [
            (2024, 1, 0, None, 1, 4, 1, 0.4),
            (2024, 1, 1, None, 1, 4, 1, 0.4),
            (2024, 1, 2, None, 1, 2, 3, 0.2),
            (2024, 1, 3, "", 1, -1, 1, None),
        ],
    ),
    "customer_running_sales": Example(
        make_sales_tables(
            Sale("2024-01-01", 1),
            Sale("2024-01-30", 10),
            Sale("2024-01-31", 100),
            Sale("2024-01-31", -300),
        ),
        [
            ("C1", day("2024-01-01"), 1, 1, 1),
            ("C1", day("2024-01-30"), 10, 11, 11),
            ("C1", day("2024-01-31"), -200, -189, -190),
        ],
    ),
    "customer_rfm_scores": Example(
        make_sales_tables(
            Sale("2024-01-01", 5, customer="a"),
            Sale("2024-01-01", 5, customer="b"),
            Sale("2024-01-01", 4, customer="c"),
            Sale("2024-01-08", 4, customer="c"),
            Sale("2024-01-11", -7, customer="c"),
            Sale("2024-01-11", -1, customer="d"),
        )
        | {"partners": [(code, code, "C", "CR", "1") for code in "abcd"]},
        [("a", 10, 1, 5, 1, 1, 2), ("b", 10, 1, 5, 1, 1, 2), ("c", 3, 2, 1, 4, 4, 1)],
    ),
    "customer_cohort_retention": Example(
        make_sales_tables(
            Sale("2023-11-30", -1),
            Sale("2023-12-31", 1),
            Sale("2023-12-01", 2, customer="C2"),
            Sale("2024-02-01", 4),
        ),
        [(day("2023-12-01"), 0, 2, 2, 1, 3), (day("2023-12-01"), 2, 1, 2, 0.5, 4)],
    ),
    "amounts_not_yet_due": Example(
        {
            "invoices": [
                make_header_with_due_date(1, "2022-12-01", "2023-01-03", 1),
                make_header_with_due_date(2, "2023-01-02", "2023-01-03", None),
                make_header_with_due_date(3, "2025-12-31", "2026-05-01", 4, "C2"),
                make_header_with_due_date(4, "2024-05-05", "2024-05-05", 8),
                make_header_with_due_date(5, "2024-05-05", "2024-05-01", 8),
                make_header_with_due_date(6, "2024-05-05", None, 8),
                make_header_with_due_date(7, "2024-05-05", "2024-05-09", 8, "S1"),
            ]
        },
        [
            (day("2023-01-01"), "Norte", 1, 1),
            (day("2023-01-02"), "Norte", 2, 1),
            (day("2025-12-31"), "Sin Zona", 1, 4),
        ],
    ),
    "margin_by_supplier": Example(
        {},
        [
            (2024, "S1", "Delta", 30, 30.03, -0.03, -0.001, 0),
            (2024, "NA", None, 6, 0, 6, 1, 1),
        ],
    ),
    "product_abc_classes": Example(
        make_sales_tables(
            *[
                Sale("2024-01-02", usd, item=code)
                for code, usd in zip("abcdefg", [60, 20, 15, 2.5, 2.5, 0, -1])
            ]
        )
        | items(*"abcdefg"),
        [
            ("a", 60, 1, 0.6, "A"),
            ("b", 20, 2, 0.8, "A"),
            ("c", 15, 3, 0.95, "B"),
            ("d", 2.5, 4, 0.975, "C"),
            ("e", 2.5, 5, 1, "C"),
        ],
    ),
    "stock_cover_days": Example(
        make_sales_tables(
            Sale("2024-01-01", 100),
            Sale("2024-01-02", 10),
            Sale("2024-03-31", -1),
            Sale("2024-02-01", 1, item="P2"),
        ),
        [
            ("P1", 7, 70.07, 9, 70, day("2024-01-02")),
            ("P2", -2, 0, 1, None, day("2024-02-01")),
        ],
    ),
    "product_price_history": Example(
        make_sales_tables(
            *[
                Sale(f"2024-0{month}-09", 1, price)
                for month, price in [
                    (1, 5),
                    (1, 5),
                    (1, 9),
                    (3, 5),
                    (4, 0),
                    (6, 5),
                    (6, 6),
                ]
            ]
        ),
        [
            ("P1", day("2024-01-01"), day("2024-06-01"), 5, 2),
            ("P1", day("2024-06-01"), None, 6, 1),
        ],
    ),
    "smoothed_item_demand": Example(
        make_sales_tables(
            Sale("2024-01-31", 10),
            Sale("2024-02-01", -3),
            Sale("2024-04-01", 20),
            Sale("2024-04-30", 2, item="P2"),
        ),
        [("P1", 4, 0.3 * 20 + 0.7 * 4.9, (10 + 7 + 15.1) / 3), ("P2", 1, 2, None)],
    ),
    "return_rate_by_product": Example(
        make_sales_tables(
            Sale("2024-01-02", 2, 5, customer="unknown"),
            Sale("2024-01-02", -3, 4),
            Sale("2024-01-02", -1, None, "P2"),
        ),
        [("P1", 2, 3, 10, 12, 1.5), ("P2", 0, 1, 0, 0, None)],
    ),
    "fill_rate_calendar": Example(
        make_rate_tables(
            ("2024-03-01", 510),
            ("2024-02-28", 1),
            ("2024-02-28", 500),
            ("2024-02-29", math.nan),
        ),
        [
            (day("2024-02-28"), day("2024-02-28"), 500, 0),
            (day("2024-02-29"), day("2024-02-28"), 500, 1),
            (day("2024-03-01"), day("2024-03-01"), 510, 0),
        ],
    ),
    "value_lines_at_last_known_rate": Example(
        make_sales_tables(
            Sale("2024-01-01", 1),
            Sale("2024-01-02", 1),
            Sale("2024-01-08", -2),
            Sale("2030-01-01", 3),
        )
        | make_rate_tables(("2024-01-02", 500), ("2024-01-09", 600)),
        [
            ("invoice", 1, day("2024-01-01"), "P1", 1, None, None, None),
            ("credit", 3, day("2024-01-08"), "P1", -2, day("2024-01-02"), 500, -1000),
            ("invoice", 4, day("2030-01-01"), "P1", 3, day("2024-01-09"), 600, 1800),
        ],
    ),
    "compare_monthly_rate_choices": Example(
        make_monthly_file_tables(
            make_monthly_summary(2024, 1, ("P1", 2.5, 4)),
            make_monthly_summary(2024, 2, ("P1", 1, 1)),
        )
        | make_rate_tables(
            ("2024-01-05", 9),
            ("2024-01-05", 500),
            ("2024-01-06", 400),
            ("2024-01-07", 700),
            ("2024-01-31", 600),
        ),
        [(2024, 1, 4, day("2024-01-05"), 10, 5000, 6000, 5500, 4000, 7000)],
    ),
    "constant_currency_sales": Example(
        make_sales_tables(Sale("2024-01-02", 2), Sale("2024-02-01", 1))
        | make_rate_tables(
            ("2023-01-01", 9),
            ("2023-01-01", 400),
            ("2023-01-31", 500),
            ("2024-01-02", 520),
            ("2024-02-01", 530),
        ),
        [
            (2024, 1, "Uno", 2, 1040, 450, 900, 140),
            (2024, 2, "Uno", 1, 530, None, None, None),
        ],
    ),
    "invoice_exchange_gain": Example(
        {
            "invoices": [
                make_header_with_due_date(1, "2024-01-14", "2024-01-15", 2),
                make_header_with_due_date(2, "2024-10-01", "2024-09-30", 4),
                make_header_with_due_date(3, "2024-01-01", "2024-10-02", 8),
            ]
        },
        [
            (1, "C1", 2, 520.5, 510, -21),
            (2, "C1", 4, 505, 500.25, -19),
            (3, "C1", 8, None, None, None),
        ],
    ),
}

AUDITS = {
    "flag_rate_jumps": Example(
        make_sales_tables(Sale("2024-01-03", 2))
        | make_monthly_file_tables(make_monthly_summary(2024, 1, ("P1", 1, 100)))
        | make_rate_tables(
            *zip(
                [f"2024-01-0{day_of_month}" for day_of_month in range(1, 6)],
                [5000, 550, 449, 500, 500],
            )
        ),
        [
            (day("2024-01-01"), 5000, 500, 1, 100, 450_000),
            (day("2024-01-03"), 449, 500, 1, 2, -102),
        ],
    ),
    "find_rate_gaps": Example(
        make_sales_tables(
            Sale("2024-01-01", 1),
            Sale("2024-01-07", 2),
            Sale("2024-01-08", 9),
            Sale("2024-01-11", -4),
            Sale("2024-01-20", 8),
        )
        | make_rate_tables(
            ("2024-01-03", 500),
            ("2024-01-04", 500),
            ("2024-01-08", 500),
            ("2024-01-10", 500),
        ),
        [
            (day("2024-01-01"), day("2024-01-02"), 2, 1, 1),
            (day("2024-01-05"), day("2024-01-07"), 3, 1, 2),
            (day("2024-01-09"), day("2024-01-09"), 1, 0, 0),
            (day("2024-01-11"), day("2024-01-20"), 10, 2, 4),
        ],
    ),
    "find_copied_deliveries": Example(
        make_monthly_file_tables(
            *[
                make_monthly_summary(2024, 1, ("P1", 2.5, 4), ("P1", 1, None)),
                make_monthly_summary(2024, 3, ("P1", 1, 1)),
            ]
            * 2,
            "[]",
            "[] ",
        ),
        [(3, "3.json", 1, 1, 10), (4, "4.json", 2, 0, 0)],
    ),
    "measure_late_entry": Example(
        {
            "invoices": [
                make_header(entry, "2024-01-05", entered="2024-01-31T23:59")
                for entry in range(98)
            ]
            + [
                make_header(98, "2024-01-05", usd=1, entered="2024-02-01"),
                make_header(99, "2024-01-05", usd=2, entered="2024-02-20"),
            ]
        },
        [("invoice", 2024, 1, 100, 2, 3, 1, 20), ("credit", 2024, 2, 1, 0, 0, 0, 0)],
    ),
    "find_repairable_lines": Example(
        make_sales_tables(
            Sale("2024-01-02", 1, item="p-1"),
            Sale("2024-01-02", -2, customer=" c1"),
            Sale("2024-01-02", 4, customer="s1"),
            Sale("2024-01-02", 8, item="p1", salesperson=20),
        ),
        [
            ("invoice", 1, "C1", "C1", "p-1", "P1", 1, 500),
            ("credit", 2, " c1", "C1", "P1", "P1", -2, -1000),
        ],
    ),
    "reconcile_json_with_documents": Example(
        make_sales_tables(Sale("2024-01-31", 2, 3), Sale("2024-02-01", -1, 3))
        | make_monthly_file_tables(
            make_monthly_summary(2024, 1, ("P1", 2.5, 4), ("p1", 1, 1))
        ),
        [
            (2024, 1, "P1", "both", 2, 2.5, 6, 10, 4),
            (2024, 2, "P1", "documents", -1, 0, -3, 0, 3),
            (2024, 1, "p1", "json", 0, 1, 0, 1, 1),
        ],
    ),
    "profile_source_columns": Example(
        {
            "credit_lines": [
                (1, "😀😀😀", 0.0, math.nan, 1),
                (1, "  ", -0.0, 2, 1),
                (2, None, 1, 2, 1),
                (2, "", 1, 3, 1),
            ]
        },
        [
            ("credit_lines", "doc_entry", 4, 2, 0, 2, None, None),
            ("credit_lines", "item_code", 4, 2, 1, 3, 2, 3),
            ("credit_lines", "quantity", 4, 2, 0, 2, None, None),
            ("credit_lines", "price", 4, 2, 1, 2, None, None),
            ("credit_lines", "line_total", 4, 2, 0, 1, None, None),
        ],
        shown="table_name = 'credit_lines'",
    ),
    "find_unmatched_documents": Example(
        {
            "credit_lines": [
                (6, "P1", 1, 1, 4),
                (6, "P1", 1, 1, 4),
                (7, "P1", 1, 1, None),
            ]
        },
        [
            ("invoice", 6, "no_lines", 0, 999),
            ("invoice", 9, "no_header", 1, 10),
            ("credit", 1, "no_lines", 0, 999),
            ("credit", 6, "no_header", 2, 8),
            ("credit", 7, "no_header", 1, None),
        ],
    ),
    "find_document_number_gaps": Example(
        {
            "invoices": [
                make_header(entry, "2024-01-02")
                for entry in (-1, 0, 2, 3, 5_000_000_000)
            ]
        },
        [("invoice", 0, 2, 1), ("invoice", 3, 5_000_000_000, 4_999_999_996)],
    ),
    "reconcile_header_totals": Example(
        {
            "invoices": [
                make_header(entry, "2024-01-02", usd=usd)
                for entry, usd in enumerate([10.01, 9.99, 10.0101, 9.9899, None, 7])
            ],
            "invoice_lines": [(entry, "P1", 2, 6, 10) for entry in range(5)],
        },
        [
            ("invoice", 2, 10.0101, 10, 12, 0.0101),
            ("invoice", 3, 9.9899, 10, 12, -0.0101),
            ("invoice", 4, None, 10, 12, None),
        ]
        + [("credit", 1, 999, 10, 10, 989)],
    ),
    "find_duplicate_invoices": Example(
        {
            "invoices": [
                *[make_header(entry, "2024-01-02") for entry in (1, 2, 3)],
                make_header(4, "2024-01-03"),
            ],
            "invoice_lines": [
                (entry, "P1", 1, 1, entry) for entry in (1, 1, 2, 2, 3, 4, 4)
            ]
            + [(entry, None, None, 1, 1) for entry in (1, 2, 3, 3, 4)],
        },
        [(2, 1, "C1", day("2024-01-02"), 3, 2)],
    ),
    "suggest_code_repairs": Example(
        make_sales_tables(
            Sale("2024-01-02", 1, item="p 1"),
            Sale("2024-01-02", -1, item="p 1", customer="s-1"),
            Sale("2024-01-02", 1, item="Q"),
        )
        | {"articles": [*SHOP["articles"], ("P-1", None, None, Decimal(0), None)]},
        [
            ("item", "p 1", 2, "P-1", 2),
            ("item", "Q", 1, None, 0),
            ("partner", "s-1", 1, "S1", 1),
        ],
    ),
}

MASTER_JOBS = {
    "capture_master_changes": Example(
        {
            "partners_later": [
                ("C1", "alfa", "C", "CR", "1"),
                ("C2", "Beta", "C", "", "9"),
                *SHOP["partners"][2:],
            ],
            "articles_later": [
                SHOP["articles"][0],
                ("P3", None, None, Decimal("-0.5"), None),
            ],
        },
        [
            ("partner", "C1", "card_name", "changed", "Alfa", "alfa"),
            ("partner", "C2", "country", "changed", None, ""),
        ]
        + [
            row
            for column, old_value, new_value in [
                ("item_name", "Tuerca", None),
                ("u_marca", "M9", None),
                ("on_hand", "-2.700000", "-0.500000"),
                ("card_code", None, None),
            ]
            for row in [
                ("item", "P2", column, "removed", old_value, None),
                ("item", "P3", column, "added", None, new_value),
            ]
        ],
    ),
    "load_dimension_history": Example(
        make_sales_tables(
            Sale("2025-06-30", 1),
            Sale("2025-07-01", 2),
            Sale("2025-08-01", 4, customer="C2"),
        )
        | {
            "partners_later": [
                ("C1", "Alfa", "C", "CR", None),
                ("C3", None, "C", "CR", "1"),
            ],
            "articles_later": [("P1", "Tornillo", "M1", None, None)],
        },
        [
            (
                "customer",
                "C1",
                1,
                1,
                None,
                day("2025-07-01"),
                "Alfa",
                "CR",
                "Norte",
                None,
                1,
                1,
            ),
            (
                "customer",
                "C2",
                1,
                2,
                None,
                day("2025-07-01"),
                "Beta",
                "NA",
                "Sin Zona",
                None,
                1,
                4,
            ),
            (
                "customer",
                "C1",
                2,
                3,
                day("2025-07-01"),
                None,
                "Alfa",
                "CR",
                "Sin Zona",
                None,
                1,
                2,
            ),
            (
                "customer",
                "C3",
                1,
                4,
                day("2025-07-01"),
                None,
                None,
                "CR",
                "Norte",
                None,
                0,
                0,
            ),
            ("product", "P1", 1, 1, None, None, "Tornillo", None, None, "Uno", 3, 7),
            (
                "product",
                "P2",
                1,
                2,
                None,
                day("2025-07-01"),
                "Tuerca",
                None,
                None,
                "Sin Marca",
                0,
                0,
            ),
        ],
    ),
}

EXAMPLES = REPORTS | AUDITS | MASTER_JOBS
