"""Test the streaming jobs against brute-force results across multiple batches, restarts and a crash."""

from __future__ import annotations

import hashlib
import random
import shutil
import uuid
from collections import defaultdict
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmill import cli
from starmill.sources.landing import LandingZone
from starmill.star.dimensions import Dimensions
from starmill.star.documents import read_all_headers
from starmill.streaming import deliveries, documents, monitors
from starmill.streaming.sink import publish_batch
from starmill.warehouse.store import Draft, Table, Warehouse
from starmill.warehouse.tables import REJECTED_FILES
from tests.comparison import assert_rows_equal
from tests.samples import SHOP, make_header, make_workbook, write_table

ONE_WEEK = timedelta(hours=168)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(autouse=True)
def zone_with_summer_time(configure) -> None:
    configure(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture
def landing(spark, tmp_path_factory) -> LandingZone:
    return LandingZone(spark, str(tmp_path_factory.mktemp("landing")))


@pytest.fixture
def run(landing, warehouse, monkeypatch) -> Callable[..., None]:
    """Return a runner that writes rows or named files to each table's landing folder and runs a job over them.

    With ``crash``, the job first fails just after publishing, so that Spark replays the batch on restart.
    """
    original_publish = Draft.publish

    def publish_then_fail(draft: Draft) -> None:
        original_publish(draft)
        raise ConnectionError

    def run_job(job: Callable, crash: bool = False, **inputs: list | dict) -> None:
        def run_to_completion() -> None:
            writer = job(*[landing[table] for table in inputs], warehouse)
            writer.trigger(availableNow=True).start().awaitTermination()

        for table, data in inputs.items():
            write_to_landing(landing, table, data)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Draft, "publish", publish_then_fail)
                run_to_completion()
        run_to_completion()

    return run_job


def write_to_landing(landing: LandingZone, table: str, data: list | dict) -> None:
    folder = Path(landing.path(table))
    folder.mkdir(exist_ok=True)
    if isinstance(data, dict):
        for name, content in data.items():
            (folder / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
    elif data:
        write_table(folder / f"{uuid.uuid4().hex}.parquet", table, data)


def make_header_entered_at(
    entry: int,
    entered_at: datetime,
    customer: str | None = "C1",
    usd: float | None = 10.0,
) -> tuple:
    return make_header(
        entry, "2024-03-09", customer, usd=usd, entered=entered_at.isoformat()
    )


def test_older_workbook_does_not_overwrite_newer_rate(run, warehouse):
    newer = make_workbook([("2024-01-02", 500), ("2024-01-02", "501,5"), ("soon", 1)])
    run(
        deliveries.keep_rates_current,
        rate_books={"7__a.xlsx": newer, "8__b.xlsx": b"junk"},
    )
    older = make_workbook([("2024-01-03", 400), None, None, ("2024-01-02", 401)])
    run(deliveries.keep_rates_current, crash=True, rate_books={"3__a.xlsx": older})
    expected = [(date(2024, 1, 2), 501.5, 7, 3, 3), (date(2024, 1, 3), 400, 3, 2, 1)]
    assert_rows_equal(warehouse.read(deliveries.LIVE_RATES), expected)
    rejected_df = warehouse.read(deliveries.REJECTED_LIVE_RATES).select(
        "book_id", "reason"
    )
    assert_rows_equal(rejected_df, [(7, "bad_date"), (8, "unreadable")])


def test_deduplicates_files_across_restarts(run, warehouse, tmp_path_factory):
    accepted_folder = tmp_path_factory.mktemp("accepted")
    job = partial(deliveries.drop_redelivered, accepted_folder=str(accepted_folder))
    run(
        job,
        crash=True,
        monthly_files={"2__a.json": "[]", "3__b.json": "[]", "4__c.json": "ñ"},
    )
    run(job, monthly_files={"1__d.json": "ñ", "5__a.json": "[] ", "6__e.json": ""})
    originals = {2: "[]", 4: "ñ", 5: "[] ", 6: ""}
    expected = [
        (hashlib.sha256(text.encode()).hexdigest(), len(text.encode()), file_id)
        for file_id, text in originals.items()
    ]
    assert_rows_equal(warehouse.read(deliveries.ACCEPTED_CONTENTS), expected)
    assert [
        path.read_text("utf-8") for path in sorted(accepted_folder.iterdir())
    ] == list(originals.values())


def test_deduplicates_without_reading_earlier_files_or_digests(
    run, landing, warehouse, tmp_path_factory
):
    accepted_folder = tmp_path_factory.mktemp("accepted")
    job = partial(deliveries.drop_redelivered, accepted_folder=str(accepted_folder))
    run(job, monthly_files={"2__a.json": "[]"})
    digest_files = list(
        Path(warehouse.root, deliveries.ACCEPTED_CONTENTS.name).rglob("*.parquet")
    )
    for path in [*digest_files, Path(landing.path("monthly_files"), "2__a.json")]:
        path.write_bytes(b"damaged for the test")
    run(job, monthly_files={"1__b.json": "[]", "3__c.json": "[{}]"})
    assert digest_files and sorted(path.name for path in accepted_folder.iterdir()) == [
        "2__a.json",
        "3__c.json",
    ]


def test_accepts_file_arriving_between_crash_and_restart(
    run, landing, warehouse, monkeypatch, tmp_path_factory
):
    accepted_folder = tmp_path_factory.mktemp("accepted")
    original_publish = Draft.publish
    job = partial(deliveries.drop_redelivered, accepted_folder=str(accepted_folder))

    def publish_then_fail(draft: Draft) -> None:
        original_publish(draft)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", publish_then_fail)
        run(job, monthly_files={"2__a.json": "[]"})
    run(job, monthly_files={"1__copy.json": "[]", "3__c.json": "[{}]"})
    run(job, monthly_files={})
    assert sorted(path.name for path in accepted_folder.iterdir()) == [
        "2__a.json",
        "3__c.json",
    ]
    assert_rows_equal(
        warehouse.read(deliveries.ACCEPTED_CONTENTS).select("file_id"), [(2,), (3,)]
    )


def test_daily_sales_accumulate_across_batches(run, shop, warehouse):
    sources, lines = shop(), SHOP["invoice_lines"]
    job = partial(
        documents.keep_daily_sales,
        headers=read_all_headers(sources),
        dimensions=Dimensions.from_sources(sources),
    )
    run(job, invoice_lines=lines[1:], credit_lines=[])
    run(job, crash=True, invoice_lines=lines[:1], credit_lines=SHOP["credit_lines"])
    assert_rows_equal(
        warehouse.read(documents.DAILY_SALES),
        [
            (date(2024, 1, 2), "Norte", 2, 40, 20820),
            (date(2024, 1, 15), "Sin Zona", 2, 6, 3060),
            (date(2024, 2, 29), "Norte", 1, -10, -5002.5),
        ],
    )
    expected_reasons = {
        1: "no_product",
        3: "no_salesperson",
        4: "no_date",
        5: "no_customer",
        9: "no_header",
    }
    assert_rows_equal(
        warehouse.read(documents.REJECTED_LIVE_LINES).select("doc_entry", "reason"),
        expected_reasons.items(),
    )


def test_joins_lines_to_headers_regardless_of_arrival_order(run, warehouse):
    def make_lines(*entries: int) -> list[tuple]:
        return [(entry, "P1", 2, 10, 18) for entry in entries]

    job = documents.pair_headers_and_lines
    run(
        job,
        invoices=[make_header(1, "2024-01-02")],
        invoice_lines=make_lines(1, 2, 2, 9),
    )
    run(
        job,
        crash=True,
        invoices=[make_header(2, "2024-01-02", None), make_header(3, "2024-01-02")],
        invoice_lines=[],
    )
    run(job, invoices=[], invoice_lines=make_lines(1, 2))
    paired_df = warehouse.read(documents.PAIRED_LINES).select(
        "doc_entry", "card_code", "usd"
    )
    assert_rows_equal(paired_df, [(1, "C1", 20)] * 2 + [(2, None, 20)] * 3)
    assert_rows_equal(
        warehouse.read(documents.WAITING_LINES).select("doc_entry"), [(9,)]
    )


def test_large_batch_join_is_distributed_across_tasks(
    run, warehouse, configure, most_tasks
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    headers = [make_header(entry, "2024-01-02") for entry in range(5000)]
    lines = [(i % 5000, "P1", i, 2, 0) for i in range(20_000)]
    assert (
        most_tasks(
            lambda: run(
                documents.pair_headers_and_lines, invoices=headers, invoice_lines=lines
            ),
            750,
        )
        > 24
    )
    paired_df = warehouse.read(documents.PAIRED_LINES).select("doc_entry", "usd")
    assert_rows_equal(
        paired_df, [(entry, 2 * quantity) for entry, _, quantity, *_ in lines]
    )


def test_batch_prunes_buckets_and_does_not_rewrite_unrelated_waiting_lines(
    run, shop, warehouse
):
    old_entry, middle_entry, new_entry = (
        bucket * documents.DOCUMENTS_PER_BUCKET for bucket in range(3)
    )
    headers = [
        make_header(entry, "2024-01-02")
        for entry in (old_entry, middle_entry, new_entry)
    ]
    sources = shop(invoices=headers)
    static_inputs = {
        "headers": read_all_headers(sources),
        "dimensions": Dimensions.from_sources(sources),
        "version": "first",
    }
    run(
        documents.pair_headers_and_lines,
        invoices=headers,
        invoice_lines=[(old_entry + 1, "P1", 1, 1, 1)],
    )
    run(
        partial(documents.keep_daily_sales, **static_inputs),
        invoice_lines=[],
        credit_lines=[],
    )
    waiting_folders = warehouse.current().folders[documents.WAITING_LINES.name]

    # Delete the sources and corrupt the middle bucket so that reading either one fails.
    shutil.rmtree(sources.folder)
    for path in Path(warehouse.root).glob("*/*/bucket=1/*.parquet"):
        path.write_bytes(b"damaged for the test")
    run(
        documents.pair_headers_and_lines,
        invoices=[],
        invoice_lines=[(old_entry, "P1", 1, 2, 2), (new_entry, "P1", 1, 4, 4)],
    )
    run(
        partial(documents.keep_daily_sales, **static_inputs),
        invoice_lines=[],
        credit_lines=[],
    )
    assert_rows_equal(
        warehouse.read(documents.PAIRED_LINES).select("doc_entry"),
        [(old_entry,), (new_entry,)],
    )
    assert_rows_equal(
        warehouse.read(documents.DAILY_SALES), [(date(2024, 1, 2), "Norte", 2, 6, 3123)]
    )
    assert warehouse.current().folders[documents.WAITING_LINES.name] == waiting_folders


def test_counts_each_invoice_in_four_sliding_windows_including_late_data(
    run, warehouse
):
    rng = random.Random(1)
    timestamps = [
        datetime(2024, 3, 9)
        + timedelta(hours=rng.randrange(60))
        - rng.randrange(2) * ONE_MICROSECOND
        for _ in range(80)
    ]
    invoices = [
        make_header_entered_at(entry, entered_at, usd=rng.choice([2.5, None]))
        for entry, entered_at in enumerate(timestamps)
    ]
    invoices.append(make_header(99, None, usd=None, entered="1969-12-31T23:00"))
    metrics_by_window = defaultdict(list)
    for _, posted, *_, usd, entered_at in invoices:
        latest_start = datetime(
            entered_at.year, entered_at.month, entered_at.day, entered_at.hour // 6 * 6
        )
        for offset_hours in (0, 6, 12, 18):
            is_backdated = posted is not None and posted < entered_at.date()
            metrics_by_window[latest_start - timedelta(hours=offset_hours)].append(
                (1, is_backdated, usd or 0)
            )

    run(monitors.watch_entry_volume, crash=True, invoices=invoices[:40])
    run(monitors.watch_entry_volume, invoices=invoices[40:])
    expected = [
        (start, *map(sum, zip(*metrics)))
        for start, metrics in metrics_by_window.items()
    ]
    assert_rows_equal(warehouse.read(monitors.ENTRY_WINDOWS), expected)


def test_buying_sessions_end_only_when_gap_exceeds_one_week(run, warehouse):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    invoices = [
        make_header_entered_at(
            entry,
            start
            + rng.randrange(60) * ONE_WEEK / 2
            + rng.randrange(2) * ONE_MICROSECOND,
            rng.choice(["C1", "c1", None]),
        )
        for entry in range(90)
    ]
    sessions = []
    for customer, entered_at in sorted((row[3], row[7]) for row in invoices if row[3]):
        if (
            not sessions
            or sessions[-1][0] != customer
            or entered_at - sessions[-1][-1] > ONE_WEEK
        ):
            sessions.append([customer])
        sessions[-1].append(entered_at)

    # The last batch is out of order, so it reopens and merges closed sessions.
    sorted_invoices = sorted(invoices[:70], key=lambda row: row[7])
    for batch in (sorted_invoices[:35], sorted_invoices[35:], invoices[70:]):
        run(monitors.track_buying_spells, invoices=batch)
    expected = [
        (customer, times[0], times[-1], len(times), 10 * len(times))
        for customer, *times in sessions
    ]
    assert_rows_equal(warehouse.read(monitors.BUYING_SPELLS).drop("is_open"), expected)


def test_detects_cancellations_when_either_document_arrives_late(run, warehouse):
    distant_past = datetime(1900, 1, 1)
    spring = datetime(2024, 3, 5)
    autumn = datetime(2024, 10, 30)
    invoices = [
        make_header_entered_at(1, distant_past),
        make_header_entered_at(2, spring),
        make_header_entered_at(3, spring),
        make_header_entered_at(4, autumn),
    ]
    invoices += [
        make_header_entered_at(5, spring, None),
        make_header_entered_at(6, spring, usd=0),
        make_header_entered_at(7, datetime(2030, 1, 1)),
    ]
    early_credits = [
        make_header_entered_at(1, distant_past),
        make_header_entered_at(2, spring - ONE_MICROSECOND),
        make_header_entered_at(3, spring, None),
        make_header_entered_at(4, spring, usd=0),
    ]
    late_credits = [
        make_header_entered_at(5, spring + ONE_WEEK),
        make_header_entered_at(6, spring + ONE_WEEK + ONE_MICROSECOND),
        make_header_entered_at(7, autumn + ONE_WEEK - ONE_MICROSECOND),
    ]
    late_credits += [
        make_header_entered_at(8, autumn, "c1"),
        make_header_entered_at(9, autumn, usd=10.01),
    ]

    run(monitors.alert_on_cancellations, invoices=invoices, credit_notes=[])
    run(
        monitors.alert_on_cancellations,
        crash=True,
        invoices=[],
        credit_notes=early_credits,
    )
    run(monitors.alert_on_cancellations, invoices=[], credit_notes=late_credits)
    out_of_order_batch = {
        "invoices": [make_header_entered_at(8, autumn, "c1")],
        "credit_notes": [make_header_entered_at(10, distant_past + ONE_WEEK / 2)],
    }
    run(monitors.alert_on_cancellations, **out_of_order_batch)
    alerts_df = warehouse.read(monitors.CANCELLATIONS).select(
        "invoice_entry", "credit_entry", "seconds_between"
    )
    assert_rows_equal(
        alerts_df,
        [
            (1, 1, 0),
            (2, 5, 604_800),
            (3, 5, 604_800),
            (4, 7, 604_799),
            (8, 8, 0),
            (1, 10, 302_400),
        ],
    )


def test_retries_batch_on_publish_conflict(spark, warehouse):
    numbers_table = Table("Numbers", {"id": "bigint"})
    concurrent_drafts = [Warehouse(spark, warehouse.root).draft()]

    def append_batch(draft: Draft, batch_df) -> None:
        draft.append(numbers_table, batch_df)
        if concurrent_drafts:
            concurrent_drafts.pop().publish()

    publish_batch(spark.range(2), 0, warehouse, "numbers", append_batch)
    assert warehouse.current().number == 2
    assert_rows_equal(warehouse.read(numbers_table), [(0,), (1,)])


def test_cli_writes_multiple_streams_to_one_warehouse(
    shop, landing, warehouse, tmp_path_factory
):
    accepted_folder = tmp_path_factory.mktemp("accepted")
    write_to_landing(landing, "monthly_files", {"a.json": "[]", "b.json": "[]"})
    for table in ("invoices", "invoice_lines", "credit_lines"):
        write_to_landing(landing, table, SHOP[table])
    cli.main(["watch", "pairing", landing.folder, warehouse.root])
    cli.main(["watch-sales", landing.folder, shop().folder, warehouse.root])
    cli.main(
        ["watch-redeliveries", landing.folder, str(accepted_folder), warehouse.root]
    )
    assert [
        warehouse.read(table).count()
        for table in (documents.PAIRED_LINES, documents.DAILY_SALES)
    ] == [8, 3]
    assert len(list(accepted_folder.glob("monthly_files/*"))) == 1
