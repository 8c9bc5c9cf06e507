"""Command-line interface for loading, updating and reporting on a sales warehouse and its sources."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmill.catalog import COMPACTABLE_TABLES, QUERIES, STREAMS, WAREHOUSE_REPORTS
from starmill.operators.sizing import small_tasks
from starmill.plans.corrections import restate_facts, upsert_rates
from starmill.plans.database_transfer import publish_star, snapshot_database
from starmill.plans.exports import shifted_sources
from starmill.plans.full_load import STEPS, build_warehouse
from starmill.plans.history import apply_master_extracts, log_master_changes
from starmill.plans.intake import receive_folder
from starmill.plans.operational_load import (
    run_incremental_load,
    refresh_operational,
    retry_rejected_lines,
)
from starmill.plans.summary_load import load_monthly_files, retry_rejected_sales
from starmill.plans.time_load import load_rate_sheet, load_rate_workbooks
from starmill.session import build_session
from starmill.sources.database import Database
from starmill.sources.landing import LandingZone
from starmill.sources.tables import MASTER_TABLES, Sources
from starmill.sources.workbooks import RATE_SHEET_NAME
from starmill.star.dimensions import Dimensions
from starmill.star.documents import read_all_headers
from starmill.star.views import read_stored_sales
from starmill.streaming.deliveries import drop_redelivered, load_summaries
from starmill.streaming.documents import keep_daily_sales
from starmill.warehouse.store import Warehouse
from starmill.warehouse.tables import FACT_SALES

_ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from the list command",
    },
    "report": {"choices": WAREHOUSE_REPORTS},
    "job": {"choices": STREAMS},
    "sources": {"help": "folder of source tables"},
    "later": {"help": "folder with later extracts of the source tables"},
    "files": {"help": "a delivered file, or a folder of them"},
    "landing": {
        "help": "folder with a subfolder for each table whose files keep arriving"
    },
    "accepted": {"help": "landing folder to pass the distinct files on to"},
    "warehouse": {"help": "warehouse folder"},
    "url": {"help": "JDBC URL"},
    "--properties": {
        "type": Path,
        "help": "JSON file of JDBC options, such as user and password",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "tasks that may use the database at once",
    },
    "--shift-years": {
        "type": int,
        "default": 0,
        "help": "move all document dates by this many years",
    },
    "--stop-after": {
        "choices": STEPS,
        "help": "stop after this step; the same command continues later",
    },
    "--entered-before": {
        "type": datetime.fromisoformat,
        "help": "leave documents entered from this time on",
    },
    "--valid-from": {
        "type": date.fromisoformat,
        "help": "the day from which changes hold; omit for the first extract",
    },
    "--sheet": {"default": RATE_SHEET_NAME, "help": "name of the sheet with the rates"},
    "--day-first": {"action": "store_true", "help": "read 3/4/2024 as 3 April"},
    "--replace-batches": {
        "action": "store_true",
        "help": "a file sent again replaces its earlier facts",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--output": {
        "help": "new folder to write the rows to as Parquet, instead of showing the first"
    },
}
_COMMANDS: dict[str, tuple[Callable[..., None], tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    options.pop("run")(**options)


def _command(
    name: str, *arguments: str
) -> Callable[[Callable[..., None]], Callable[..., None]]:
    """Register a function as a subcommand. The listed arguments are passed to it as keyword arguments."""

    def register(handler: Callable[..., None]) -> Callable[..., None]:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("load", "sources", "warehouse", "--shift-years", "--stop-after")
def _load(
    sources: str, warehouse: str, shift_years: int, stop_after: str | None
) -> None:
    """Rebuild the whole star schema, or resume an interrupted rebuild."""
    build_warehouse(
        _open_warehouse(warehouse),
        Sources(_get_spark(), sources),
        shift_years,
        stop_after,
    )


@_command("load-rate-sheet", "sources", "warehouse", "--day-first")
def _load_rate_sheet(sources: str, warehouse: str, day_first: bool) -> None:
    """Sync the time dimension with the head office's rate sheet."""
    with _open_warehouse(warehouse).update() as draft:
        load_rate_sheet(
            draft, Sources(_get_spark(), sources).as_stored("rate_sheet"), day_first
        )


@_command("load-rates", "files", "warehouse", "--sheet", "--day-first")
def _load_rates(files: str, warehouse: str, sheet: str, day_first: bool) -> None:
    """Load exchange rates from new workbooks into the time dimension."""
    with _open_warehouse(warehouse).update() as draft:
        load_rate_workbooks(
            draft, receive_folder(draft, files, "rate_books"), sheet, day_first
        )


@_command("refresh", "sources", "warehouse", "--shift-years")
def _refresh(sources: str, warehouse: str, shift_years: int) -> None:
    """Reload customers, products, salespeople and all document facts."""
    refresh_operational(
        _open_warehouse(warehouse),
        shifted_sources(Sources(_get_spark(), sources), shift_years),
    )


@_command("catch-up", "sources", "warehouse", "--entered-before")
def _catch_up(sources: str, warehouse: str, entered_before: datetime | None) -> None:
    """Incrementally load new dimension members and the documents entered since the last load."""
    run_incremental_load(
        _open_warehouse(warehouse), Sources(_get_spark(), sources), entered_before
    )


@_command("load-summaries", "files", "warehouse", "--replace-batches")
def _load_summaries(files: str, warehouse: str, replace_batches: bool) -> None:
    """Append sales from new monthly JSON files."""
    with _open_warehouse(warehouse).update() as draft:
        load_monthly_files(
            draft, receive_folder(draft, files, "monthly_files"), replace_batches
        )


@_command("correct-rates", "files", "warehouse", "--sheet", "--day-first")
def _correct_rates(files: str, warehouse: str, sheet: str, day_first: bool) -> None:
    """Upsert corrected rates, restate the affected facts, and retry sales rejected for a missing rate."""
    with _open_warehouse(warehouse).update() as draft:
        upsert_rates(
            draft, receive_folder(draft, files, "rate_books"), sheet, day_first
        )
        restate_facts(draft)
        retry_rejected_lines(draft)
        retry_rejected_sales(draft)


@_command("retry-rejects", "warehouse")
def _retry_rejects(warehouse: str) -> None:
    """Load quarantined lines and sales whose missing dimension member or rate is now available."""
    with _open_warehouse(warehouse).update() as draft:
        retry_rejected_lines(draft)
        retry_rejected_sales(draft)


@_command("version-masters", "sources", "warehouse", "--valid-from")
def _version_masters(sources: str, warehouse: str, valid_from: date | None) -> None:
    """Apply full master data extracts to the customer and product history."""
    with _open_warehouse(warehouse).update() as draft:
        apply_master_extracts(
            draft, Sources(_get_spark(), sources).check(MASTER_TABLES), valid_from
        )


@_command("compare-masters", "sources", "later", "warehouse")
def _compare_masters(sources: str, later: str, warehouse: str) -> None:
    """Log every value that differs between two extracts of the partner and item master data."""
    with _open_warehouse(warehouse).update() as draft:
        log_master_changes(
            draft, Sources(_get_spark(), sources), Sources(_get_spark(), later)
        )


@_command("watch-summaries", "landing", "warehouse", "--replace-batches", "--every")
def _watch_summaries(
    landing: str, warehouse: str, replace_batches: bool, every: str | None
) -> None:
    """Load monthly JSON files as they arrive, reading each file only once."""
    file_stream = LandingZone(_get_spark(), landing)["monthly_files"]
    _run_stream(
        load_summaries(file_stream, _open_warehouse(warehouse), replace_batches), every
    )


@_command("watch-redeliveries", "landing", "accepted", "warehouse", "--every")
def _watch_redeliveries(
    landing: str, accepted: str, warehouse: str, every: str | None
) -> None:
    """Deduplicate monthly files and forward them to a second landing folder."""
    file_stream = LandingZone(_get_spark(), landing)["monthly_files"]
    accepted_path = LandingZone(_get_spark(), accepted).path("monthly_files")
    _run_stream(
        drop_redelivered(file_stream, _open_warehouse(warehouse), accepted_path), every
    )


@_command("watch-sales", "landing", "sources", "warehouse", "--every")
def _watch_sales(landing: str, sources: str, warehouse: str, every: str | None) -> None:
    """Update net sales per day and zone as document lines arrive."""
    landing_zone = LandingZone(_get_spark(), landing)
    tables = Sources(_get_spark(), sources)
    line_streams = landing_zone["invoice_lines"], landing_zone["credit_lines"]
    version = tables.fingerprint(
        [*MASTER_TABLES, "rate_sheet", "invoices", "credit_notes"]
    )
    static_inputs = read_all_headers(tables), Dimensions.from_sources(tables), version
    _run_stream(
        keep_daily_sales(*line_streams, _open_warehouse(warehouse), *static_inputs),
        every,
    )


@_command("watch", "job", "landing", "warehouse", "--every")
def _watch(job: str, landing: str, warehouse: str, every: str | None) -> None:
    """Run one of the other streaming jobs."""
    build_writer, tables = STREAMS[job]
    landing_zone = LandingZone(_get_spark(), landing)
    _run_stream(
        build_writer(
            *[landing_zone[table] for table in tables], _open_warehouse(warehouse)
        ),
        every,
    )


@_command("snapshot", "url", "sources", "--properties", "--connections")
def _snapshot(
    url: str, sources: str, properties: Path | None, connections: int
) -> None:
    """Copy the operational database into a new source folder."""
    snapshot_database(_open_database(url, properties, connections), sources)


@_command("publish", "warehouse", "url", "--properties", "--connections")
def _publish(
    warehouse: str, url: str, properties: Path | None, connections: int
) -> None:
    """Mirror the star schema in a SQL database."""
    publish_star(
        _open_warehouse(warehouse).current(),
        _open_database(url, properties, connections),
    )


@_command("compact", "warehouse")
def _compact(warehouse: str) -> None:
    """Compact tables that loads and streams spread across multiple folders, and list unused folders."""
    target = _open_warehouse(warehouse)
    with target.update() as draft:
        for table in COMPACTABLE_TABLES:
            if len(draft.folders.get(table.name, [])) > 1:
                draft.report(
                    table.name,
                    compacted=draft.replace(table, draft.read(table).hint("rebalance")),
                )
    print("\n".join(target.unused_folders()))


@_command("status", "warehouse")
def _status(warehouse: str) -> None:
    """Show the current release and the counts reported by its job."""
    release = _open_warehouse(warehouse).current()
    print(
        json.dumps(
            {
                "release": release.number,
                "marks": release.marks,
                "counts": release.counts,
            },
            indent=2,
        )
    )


@_command("report", "report", "warehouse", "--output")
def _report(report: str, warehouse: str, output: str | None) -> None:
    """Run a report on the facts of a loaded warehouse."""
    build_report, dimensions = WAREHOUSE_REPORTS[report]
    release = _open_warehouse(warehouse).current()
    with small_tasks(release.read(FACT_SALES)):
        _write_or_show(build_report(read_stored_sales(release, dimensions)), output)


@_command("query", "query", "sources", "--output")
def _query(query: str, sources: str, output: str | None) -> None:
    """Run a trial load, an audit, a report or a model on a source folder."""
    _write_or_show(QUERIES[query](_get_spark(), sources), output)


@_command("list")
def _list() -> None:
    """List the available queries."""
    for name, query in QUERIES.items():
        print(f"{name:32} {query.__doc__.splitlines()[0]}")


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(path: str) -> Warehouse:
    return Warehouse(_get_spark(), path)


def _open_database(url: str, properties: Path | None, connections: int) -> Database:
    return Database(
        _get_spark(),
        url,
        json.loads(properties.read_text()) if properties else {},
        connections,
    )


def _run_stream(writer: DataStreamWriter, every: str | None) -> None:
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    triggered_writer.start().awaitTermination()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()
