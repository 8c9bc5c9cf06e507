"""Streaming jobs for document headers and lines."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.amounts import fact_totals
from starmill.operators.sizing import small_tasks
from starmill.operators.staging import run_concurrently, split
from starmill.star.dimensions import Dimensions
from starmill.star.documents import (
    union_invoices_and_credits,
    match_headers,
    match_lines,
)
from starmill.streaming.buckets import assign_bucket, in_buckets_of
from starmill.streaming.sink import publish_batches
from starmill.warehouse.store import Draft, Table, Warehouse
from starmill.warehouse.tables import REJECTED_LINES

DAILY_SALES = Table(
    "LIVE_DailySales",
    {
        "date": "date",
        "zone": "string",
        "facts": "bigint",
        "usd": "double",
        "crc": "double",
    },
)
REJECTED_LIVE_LINES = Table("REJECT_LiveLines", REJECTED_LINES.columns)

_HEADER_COLUMNS = {
    "doc_entry": "bigint",
    "doc_date": "date",
    "card_code": "string",
    "slp_code": "bigint",
}
_LINE_COLUMNS = {
    "doc_entry": "bigint",
    "item_code": "string",
    "quantity": "double",
    "price": "double",
}
_LOOKUP_COLUMNS = {"date": "date", "tipo_cambio": "double", "zone": "string"}
_MATCH_FLAG_COLUMNS = dict.fromkeys(
    ["has_header", "has_customer", "has_salesperson"], "boolean"
)

MATCHED_HEADERS = Table(
    "STAGE_MatchedHeaders",
    {
        "kind": "string",
        **_HEADER_COLUMNS,
        **_LOOKUP_COLUMNS,
        **_MATCH_FLAG_COLUMNS,
        "bucket": "int",
    },
    partition_by=("bucket",),
)
KNOWN_ITEMS = Table("STAGE_KnownItems", {"item_code": "string"})
ARRIVED_HEADERS = Table(
    "STAGE_ArrivedHeaders",
    {**_HEADER_COLUMNS, "bucket": "int"},
    partition_by=("bucket",),
)
WAITING_LINES = Table(
    "STAGE_WaitingLines", {**_LINE_COLUMNS, "bucket": "int"}, partition_by=("bucket",)
)
PAIRED_LINES = Table(
    "STAGE_PairedLines", {**_HEADER_COLUMNS, **_LINE_COLUMNS, "usd": "double"}
)

# Release metadata key for the version of the headers and dimensions used to build MATCHED_HEADERS.
MATCHED_VERSION_KEY = "daily_sales_matched_version"

DOCUMENTS_PER_BUCKET = 1_000_000


def keep_daily_sales(
    invoice_lines: DataFrame,
    credit_lines: DataFrame,
    warehouse: Warehouse,
    headers: DataFrame,
    dimensions: Dimensions,
    version: str | None = None,
) -> DataStreamWriter:
    """Incrementally aggregate net sales by day and zone. Late-arriving lines are never dropped.

    ``headers`` (invoices and credit notes) and ``dimensions`` are static. They are joined and staged once, and each
    batch reads only the buckets for its document numbers. A restart rebuilds the staging tables unless the same
    ``version`` is passed. Lines that fail a lookup, including those without a header, are quarantined.
    """
    version = version or uuid.uuid4().hex
    fact_columns = ["date", "zone", "doc_total", "doct_total_fc"]
    sum_exprs = [F.sum(name).alias(name) for name in ("facts", "usd", "crc")]

    def process_batch(draft: Draft, lines_df: DataFrame) -> None:
        steps = [partial(in_buckets_of, _with_bucket(lines_df))]
        if draft.marks.get(MATCHED_VERSION_KEY) != version:
            steps.append(
                partial(
                    draft.replace,
                    MATCHED_HEADERS,
                    _with_bucket(match_headers(headers, dimensions)),
                )
            )
            steps.append(partial(draft.replace, KNOWN_ITEMS, dimensions.products))
            draft.marks[MATCHED_VERSION_KEY] = version
        bucket_filter, *_ = run_concurrently(draft.spark, *steps)
        staged_dimensions = replace(dimensions, products=draft.read(KNOWN_ITEMS))
        matched_df = match_lines(
            lines_df,
            draft.read(MATCHED_HEADERS).filter(bucket_filter),
            staged_dimensions,
        )
        with split(
            matched_df, isnull("reason"), fact_columns, REJECTED_LIVE_LINES.columns
        ) as (facts_df, rejected_df):
            batch_totals_df = facts_df.groupBy("date", "zone").agg(
                *fact_totals(facts="1")
            )
            totals_df = (
                batch_totals_df.unionByName(draft.read(DAILY_SALES))
                .groupBy("date", "zone")
                .agg(*sum_exprs)
            )
            summary_count = draft.replace(DAILY_SALES, totals_df)
            rejected_count = draft.append(
                REJECTED_LIVE_LINES, rejected_df.hint("rebalance")
            )
        draft.report(
            "document_lines", summary_rows=summary_count, rejected=rejected_count
        )

    return publish_batches(
        union_invoices_and_credits(invoice_lines, credit_lines),
        warehouse,
        "daily_sales",
        process_batch,
    )


def pair_headers_and_lines(
    invoices: DataFrame, invoice_lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Join invoice lines to their headers and stage the result, regardless of arrival order or delay.

    Without a watermark, a stream-stream join would keep every line in state indefinitely, with all lines of an
    invoice in one task. Instead, lines are buffered in a regular table only until their header arrives. Each batch
    reads only the buckets for its document numbers and rewrites only the directories with newly matched lines.
    """
    combined_df = invoices.selectExpr(
        *_HEADER_COLUMNS, "true AS is_header"
    ).unionByName(
        invoice_lines.selectExpr(*_LINE_COLUMNS, "false AS is_header"),
        allowMissingColumns=True,
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Limit task size because a backlog arrives as a single, arbitrarily large batch.
        with small_tasks(batch_df, megabytes=16):
            _join_lines_to_headers(draft, batch_df)

    return publish_batches(
        _with_bucket(combined_df), warehouse, "pairing", process_batch
    )


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.select("*", assign_bucket(col("doc_entry"), DOCUMENTS_PER_BUCKET))


def _join_lines_to_headers(draft: Draft, batch_df: DataFrame) -> None:
    new_headers_df = batch_df.filter("is_header").selectExpr(*ARRIVED_HEADERS.columns)
    new_lines_df = batch_df.filter("NOT is_header").selectExpr(*WAITING_LINES.columns)
    resolved_lines_df = draft.take_out(
        WAITING_LINES,
        lambda df: df.filter(in_buckets_of(new_headers_df)).join(
            new_headers_df, "doc_entry", "left_semi"
        ),
    )
    # Only new lines can match a previously stored header.
    headers_df = new_headers_df.unionByName(
        draft.read(ARRIVED_HEADERS).filter(in_buckets_of(new_lines_df))
    )
    lines_df = new_lines_df.unionByName(resolved_lines_df).selectExpr(
        "*", "quantity * price AS usd"
    )
    joined_df = lines_df.join(
        headers_df.selectExpr(*_HEADER_COLUMNS, "true AS has_header"),
        "doc_entry",
        "left",
    )
    with split(
        joined_df, col("has_header"), PAIRED_LINES.columns, WAITING_LINES.columns
    ) as (matched_df, unmatched_df):
        matched_count, _ = run_concurrently(
            draft.spark,
            lambda: draft.append(PAIRED_LINES, matched_df),
            lambda: draft.append(ARRIVED_HEADERS, new_headers_df),
        )
        unmatched_count = draft.append(WAITING_LINES, unmatched_df)
    draft.report("invoice_lines", paired=matched_count, set_aside=unmatched_count)
