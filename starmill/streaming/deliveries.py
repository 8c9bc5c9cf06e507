"""Streaming ingestion of delivered files: monthly summaries and rate workbooks.

Each job consumes file listings from a watched directory and reads only files it has not already ingested.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from starmill.operators.staging import (
    cached,
    run_concurrently,
    materialize,
    materialize_with_metrics,
)
from starmill.plans.intake import receive
from starmill.plans.summary_load import load_monthly_files
from starmill.sources.deliveries import (
    as_deliveries,
    open_files,
    stamp,
    with_contents,
    write_deliveries,
)
from starmill.star.rates import (
    get_rejected_quotes,
    get_valid_quotes,
    parse_workbook_quotes,
)
from starmill.streaming.sink import publish_batches
from starmill.warehouse.store import Draft, Table, Warehouse
from starmill.warehouse.tables import RECEIVED_FILES, REJECTED_WORKBOOK_ROWS

LIVE_RATES = Table(
    "LIVE_Rates",
    {
        "date": "date",
        "tipo_cambio": "double",
        "book_id": "bigint",
        "row_no": "bigint",
        "quotes": "bigint",
    },
)
REJECTED_LIVE_RATES = Table("REJECT_LiveRates", REJECTED_WORKBOOK_ROWS.columns)
ACCEPTED_CONTENTS = Table(
    "LOG_AcceptedContents",
    {"content_sha256": "string", "byte_count": "bigint", "file_id": "bigint"},
)
RECEIVED_LIVE_RATES = replace(
    RECEIVED_FILES["rate_books"], name="LOG_ReceivedLiveRates"
)


def load_summaries(
    files: DataFrame, warehouse: Warehouse, replace_batches: bool = False
) -> DataStreamWriter:
    """Load monthly files into the fact table on arrival, committing new dimension members and facts atomically."""

    def process_batch(draft: Draft, listed: DataFrame) -> None:
        load_monthly_files(
            draft, receive(draft, listed, "monthly_files"), replace_batches
        )

    return publish_batches(files, warehouse, "summaries", process_batch)


def keep_rates_current(books: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each date's rate from the latest workbook, regardless of arrival order."""
    return publish_batches(books, warehouse, "rates", _merge_rates)


def drop_redelivered(
    files: DataFrame, warehouse: Warehouse, accepted_folder: str
) -> DataStreamWriter:
    """Deduplicate files by content, with no time limit, and write one copy of each to ``accepted_folder``.

    File names and content hashes are kept in Spark's state store, so a batch looks up its own keys without
    scanning history. Duplicate payloads are never shuffled to a single task.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_files_df, metrics = materialize_with_metrics(
            batch_df, "count(1)", "sum(file.size)"
        )
        deliveries_df = as_deliveries(
            open_files(new_files_df.select("file.*"), *metrics), "monthly_files"
        )
        # Idempotent: if the batch fails after this, the retry selects the same deliveries and writes the same files.
        _, accepted_count = run_concurrently(
            draft.spark,
            lambda: write_deliveries(deliveries_df, accepted_folder, "monthly_files"),
            lambda: draft.append(ACCEPTED_CONTENTS, new_files_df),
        )
        draft.report("monthly_files", accepted=accepted_count)

    def process_replayed_batch(draft: Draft, batch_df: DataFrame) -> None:
        # A batch replayed after a crash lists the directory again, so it may include newly arrived files.
        process_batch(
            draft,
            materialize(batch_df).join(
                draft.read(ACCEPTED_CONTENTS), "content_sha256", "left_anti"
            ),
        )

    return publish_batches(
        _deduplicate_by_content(files),
        warehouse,
        "redeliveries",
        process_batch,
        process_replayed_batch,
    ).outputMode("update")


def _deduplicate_by_content(files: DataFrame) -> DataFrame:
    """Emit each content hash in the first micro-batch that contains it, keeping the file with the lowest ``file_id``.

    Unlike ``dropDuplicates``, an aggregation selects the same copy when a batch is replayed.
    """
    new_files_df = files.withColumn("stamp", stamp()).dropDuplicates(["name", "stamp"])
    hashes_df = as_deliveries(
        with_contents(new_files_df),
        "monthly_files",
        struct(*files.columns).alias("file"),
    ).selectExpr(
        "sha2(json_text, 256) AS content_sha256",
        "octet_length(json_text) AS byte_count",
        "struct(current_timestamp() AS batch_time, file_id, file) AS delivery",
    )
    state_df = hashes_df.groupBy("content_sha256", "byte_count").agg(
        F.min("delivery").alias("first"),
        F.max("delivery.batch_time").alias("last_batch_time"),
    )
    first_seen_df = state_df.filter("first.batch_time = last_batch_time")
    return first_seen_df.select(
        "content_sha256", "byte_count", "first.file_id", "first.file"
    )


def _merge_rates(draft: Draft, listed: DataFrame) -> None:
    with cached(
        parse_workbook_quotes(receive(draft, listed, "rate_books", RECEIVED_LIVE_RATES))
    ) as quotes_df:
        merged_df = (
            draft.read(LIVE_RATES)
            .unionByName(get_valid_quotes(quotes_df).withColumn("quotes", lit(1)))
            .groupBy("date")
            .agg(
                expr("max(struct(book_id, row_no, tipo_cambio)) AS latest"),
                F.sum("quotes").alias("quotes"),
            )
        )
        date_count = draft.replace(
            LIVE_RATES, merged_df.select("date", "latest.*", "quotes")
        )
        rejected_count = draft.append(
            REJECTED_LIVE_RATES, get_rejected_quotes(quotes_df).hint("rebalance")
        )
    draft.report("rate_books", dates=date_count, rejected=rejected_count)
