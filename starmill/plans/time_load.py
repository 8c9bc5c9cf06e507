"""Load the time dimension from the head office's rate sheet or from branch workbooks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.operators.members import get_new_members, replace_members
from starmill.operators.staging import cached, run_concurrently
from starmill.sources.workbooks import RATE_SHEET_NAME
from starmill.star.rates import (
    get_rejected_quotes,
    parse_sheet_quotes,
    build_time_members,
    parse_workbook_quotes,
    summarize_workbook_status,
)
from starmill.warehouse.store import Draft
from starmill.warehouse.tables import (
    DIM_TIME,
    REJECTED_RATES,
    REJECTED_WORKBOOK_ROWS,
    SEEN_WORKBOOKS,
)


def load_rate_sheet(draft: Draft, sheet: DataFrame, day_first: bool = False) -> None:
    """Sync the time dimension with the rate sheet and quarantine invalid rows.

    Existing rows keep their surrogate keys. A row deleted from the sheet is retained because facts may
    reference it, but its ``row_no`` is set to null so that any other rate for its date takes precedence.
    """
    quotes = parse_sheet_quotes(sheet, day_first)
    is_reload = draft.has(DIM_TIME)
    key_columns = ["date", "row_no", "from_sheet"]
    existing = draft.read(DIM_TIME).selectExpr("*", "book_id IS NULL AS from_sheet")
    incoming = build_time_members(quotes).selectExpr("*", "true AS from_sheet")
    loaded_count, rejected_count = run_concurrently(
        draft.spark,
        lambda: draft.replace(
            DIM_TIME, replace_members(existing, incoming, key_columns, "id_time")
        ),
        lambda: draft.replace(REJECTED_RATES, get_rejected_quotes(quotes)),
    )
    if is_reload:
        unmatched = existing.join(incoming, key_columns, "left_anti")
        draft.append(
            DIM_TIME,
            unmatched.withColumn("row_no", expr("if(from_sheet, NULL, row_no)")),
        )
    draft.report(
        "rate_sheet",
        valid=loaded_count,
        invalid=rejected_count,
        loaded=loaded_count,
        rejected=rejected_count,
    )


def load_rate_workbooks(
    draft: Draft,
    books: DataFrame,
    sheet_name: str = RATE_SHEET_NAME,
    day_first: bool = False,
) -> None:
    """Append all valid rows from unprocessed workbooks to the time dimension."""
    with received_workbooks(draft, books, sheet_name, day_first) as quotes:
        members = get_new_members(
            draft.read(DIM_TIME),
            build_time_members(quotes),
            ["date", "book_id", "row_no"],
            "id_time",
        )
        draft.report("rate_books", loaded=draft.append(DIM_TIME, members))


@contextmanager
def received_workbooks(
    draft: Draft, books: DataFrame, sheet_name: str, day_first: bool
) -> Iterator[DataFrame]:
    """Parse new workbooks once, log their status, quarantine invalid rows and yield the cached quotes."""
    new_workbooks = books.join(draft.read(SEEN_WORKBOOKS), "book_id", "left_anti")
    with cached(parse_workbook_quotes(new_workbooks, sheet_name, day_first)) as quotes:
        counts = quotes.selectExpr(
            "count_if(row_no IS NOT NULL AND reason IS NULL) AS valid",
            "count_if(row_no IS NOT NULL AND reason IS NOT NULL) AS invalid",
            "count_if(status <> 'ok') AS refused_workbooks",
        ).first()
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                SEEN_WORKBOOKS, summarize_workbook_status(quotes).hint("rebalance")
            ),
            lambda: draft.append(
                REJECTED_WORKBOOK_ROWS, get_rejected_quotes(quotes).hint("rebalance")
            ),
        )
        draft.report("rate_books", **counts.asDict())
        yield quotes
