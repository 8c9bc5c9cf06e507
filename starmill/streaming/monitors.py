"""Streaming monitors for document entry. Entry timestamps have no time zone and are compared as wall-clock times."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, explode, expr, floor, lit, window
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.amounts import total
from starmill.functions.dates import wall_clock_micros
from starmill.operators.ordering import last_per_key
from starmill.operators.staging import run_concurrently
from starmill.star.documents import union_invoices_and_credits
from starmill.streaming.buckets import assign_bucket, in_buckets_of
from starmill.streaming.sink import publish_batches
from starmill.warehouse.store import Draft, Table, Warehouse

ENTRY_WINDOWS = Table(
    "LIVE_EntryWindows",
    {
        "window_start": "timestamp_ntz",
        "invoice_count": "bigint",
        "backdated": "bigint",
        "usd": "double",
    },
)
BUYING_SPELLS = Table(
    "LIVE_BuyingSpells",
    {
        "card_code": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "invoice_count": "bigint",
        "usd": "double",
        # 1 for sessions that a future invoice can still extend. Open sessions have their own partition,
        # which is the only one a batch rewrites as long as invoices arrive in order.
        "is_open": "int",
    },
    partition_by=("is_open",),
)
CANCELLATIONS = Table(
    "LIVE_Cancellations",
    {
        "invoice_entry": "bigint",
        "credit_entry": "bigint",
        "card_code": "string",
        "usd": "double",
        "seconds_between": "bigint",
    },
)
# Candidate documents for cancellation matching, bucketed by entry time.
ENTERED_TOTALS = Table(
    "STAGE_EnteredTotals",
    {
        "kind": "string",
        "doc_entry": "bigint",
        "card_code": "string",
        "usd": "double",
        "micros": "bigint",
        "bucket": "int",
    },
    partition_by=("bucket",),
)

# Key in the release's marks that stores the latest entry time sessionized so far.
SESSION_WATERMARK_KEY = "buying_spells_through"

HOURS_IN_WEEK = 168
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_BUCKET = 4 * HOURS_IN_WEEK * _MICROS_PER_HOUR


def watch_entry_volume(
    invoices: DataFrame,
    warehouse: Warehouse,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataStreamWriter:
    """Count total and backdated invoices per sliding window of entry time.

    There is no watermark, so late invoices are never dropped; the state is one small row per window.
    """
    windowed_df = invoices.groupBy(window("entered_at", length, slide)).agg(
        expr("count(1) AS invoice_count"),
        expr("count_if(doc_date < CAST(entered_at AS date)) AS backdated"),
        total("doc_total_fc").alias("usd"),
    )

    def upsert(draft: Draft, batch_df: DataFrame) -> None:
        # Counts only increase, so the row with the highest count is the latest version of a window.
        versions_df = draft.read(ENTRY_WINDOWS).unionByName(batch_df)
        draft.replace(
            ENTRY_WINDOWS,
            last_per_key(versions_df, ["window_start"], ["invoice_count"]),
        )

    updates_df = windowed_df.selectExpr(
        "window.start AS window_start", "* EXCEPT (window)"
    )
    return publish_batches(updates_df, warehouse, "entry_volume", upsert).outputMode(
        "update"
    )


def track_buying_spells(
    invoices: DataFrame, warehouse: Warehouse, gap_hours: int = HOURS_IN_WEEK
) -> DataStreamWriter:
    """Sessionize each customer's invoices, ending a session after more than ``gap_hours`` of inactivity.

    Unlike Spark's session window, this emits sessions while they are open and accepts arbitrarily
    late invoices, including one that merges two closed sessions.
    """
    entries_df = invoices.filter("card_code IS NOT NULL").select(
        "card_code", "entered_at", "doc_total_fc"
    )
    return publish_batches(
        entries_df,
        warehouse,
        "buying_spells",
        partial(_update_sessions, gap_hours=gap_hours),
    )


def _update_sessions(draft: Draft, invoices: DataFrame, gap_hours: int) -> None:
    earliest, latest = invoices.agg(F.min("entered_at"), F.max("entered_at")).first()
    if earliest is None:
        return
    watermark = datetime.fromisoformat(
        draft.marks.get(SESSION_WATERMARK_KEY, earliest.isoformat())
    )
    latest = max(latest, watermark)

    def build_open_predicate(as_of: datetime) -> str:
        return f"last_at + INTERVAL {int(gap_hours)} HOURS >= TIMESTAMP_NTZ '{as_of.isoformat()}'"

    # Closed sessions only need to be read when the batch contains a late invoice.
    affected_predicate = (
        "is_open = 1" if earliest >= watermark else build_open_predicate(earliest)
    )
    existing_df = draft.take_out(
        BUYING_SPELLS, lambda df: df.filter(affected_predicate)
    ).drop("is_open")
    sessions_df = _merge_adjacent_sessions(
        _build_partial_sessions(invoices, gap_hours).unionByName(existing_df), gap_hours
    )
    draft.append(
        BUYING_SPELLS,
        sessions_df.withColumn("is_open", expr(build_open_predicate(latest))),
    )
    draft.marks[SESSION_WATERMARK_KEY] = latest.isoformat()


def _build_partial_sessions(invoices: DataFrame, gap_hours: int) -> DataFrame:
    """Pre-aggregate each customer's invoices into time buckets of ``gap_hours``.

    Invoices in one bucket always share a session, so even a high-volume customer reduces to one row per bucket.
    """
    time_bucket = floor(
        wall_clock_micros("entered_at") / (gap_hours * _MICROS_PER_HOUR)
    )
    sessions_df = invoices.withColumn("part", time_bucket).selectExpr(
        "*",
        "entered_at AS first_at",
        "entered_at AS last_at",
        "1L AS invoice_count",
        "doc_total_fc AS usd",
    )
    return _aggregate_session_parts(sessions_df)


def _merge_adjacent_sessions(sessions_df: DataFrame, gap_hours: int) -> DataFrame:
    """Merge a customer's sessions that overlap or are at most ``gap_hours`` apart."""
    customer_window = Window.partitionBy("card_code").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = count_if(
        expr(f"first_at > reached + INTERVAL {int(gap_hours)} HOURS")
    ).over(customer_window)
    return _aggregate_session_parts(
        sessions_df.withColumn("reached", max_previous_end).withColumn(
            "part", session_index
        )
    )


def _aggregate_session_parts(sessions_df: DataFrame) -> DataFrame:
    merged_df = sessions_df.groupBy("card_code", "part").agg(
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
        expr("sum(invoice_count) AS invoice_count"),
        total("usd").alias("usd"),
    )
    return merged_df.drop("part")


def alert_on_cancellations(
    invoices: DataFrame,
    credit_notes: DataFrame,
    warehouse: Warehouse,
    within_hours: int = HOURS_IN_WEEK,
) -> DataStreamWriter:
    """Report credit notes entered at most ``within_hours`` after an invoice with the same customer and amount.

    Documents may arrive out of order and arbitrarily late, because they are joined against a table rather than
    state that a watermark evicts. Each batch reads only the buckets within matching range of its entry times.
    """
    max_gap_micros = within_hours * _MICROS_PER_HOUR
    entry_micros = wall_clock_micros("entered_at")
    documents_df = union_invoices_and_credits(invoices, credit_notes).filter(
        "card_code IS NOT NULL AND doc_total_fc > 0"
    )
    totals_df = documents_df.withColumnRenamed("doc_total_fc", "usd").withColumns(
        {
            "micros": entry_micros,
            "bucket": assign_bucket(entry_micros, _MICROS_PER_BUCKET),
        }
    )
    offsets = explode(
        array(
            *map(
                lit,
                [
                    *range(-max_gap_micros, max_gap_micros, _MICROS_PER_BUCKET),
                    max_gap_micros,
                ],
            )
        )
    ).alias("shift")

    def append_alerts(draft: Draft, batch_df: DataFrame) -> None:
        buckets_df = batch_df.select("micros", offsets).select(
            assign_bucket(expr("micros + shift"), _MICROS_PER_BUCKET)
        )
        stored_df = draft.read(ENTERED_TOTALS).filter(in_buckets_of(buckets_df))
        alerts_df = _match_cancellations(
            batch_df, batch_df.unionByName(stored_df), max_gap_micros
        ).union(_match_cancellations(stored_df, batch_df, max_gap_micros))
        added_count, _ = run_concurrently(
            draft.spark,
            lambda: draft.append(CANCELLATIONS, alerts_df),
            lambda: draft.append(ENTERED_TOTALS, batch_df),
        )
        draft.report(CANCELLATIONS.name, added=added_count)

    return publish_batches(
        totals_df.select(*ENTERED_TOTALS.columns),
        warehouse,
        "cancellations",
        append_alerts,
    )


def _match_cancellations(
    left_df: DataFrame, right_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Join invoices in ``left_df`` to credit notes in ``right_df``. The period key limits fan-out for repeat buyers."""
    period_expr = f"micros DIV {max_gap_micros + 1}"
    invoices = left_df.filter("kind = 'invoice'").selectExpr(
        "doc_entry AS invoice_entry",
        "card_code",
        "usd",
        "micros AS sold_at",
        f"{period_expr} AS period",
    )
    credit_notes = right_df.filter("kind = 'credit'").selectExpr(
        "doc_entry AS credit_entry",
        "card_code",
        "usd",
        "micros",
        f"explode(array({period_expr} - 1, {period_expr})) AS period",
    )
    matched_df = invoices.join(credit_notes, ["card_code", "usd", "period"]).filter(
        f"micros - sold_at BETWEEN 0 AND {max_gap_micros}"
    )
    return matched_df.withColumn(
        "seconds_between", expr(f"(micros - sold_at) DIV {_MICROS_PER_SECOND}")
    )
