"""What the command line can run, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmill.audits import queries as audit_queries
from starmill.models import queries as model_queries
from starmill.plans import queries as load_queries
from starmill.reports import customers, estimates, products, sales, salespeople
from starmill.reports import queries as report_queries
from starmill.streaming import deliveries, documents, monitors
from starmill.warehouse import tables
from starmill.warehouse.store import Table
from starmill.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALESPERSON,
    DIM_TIME,
)

# Every public function of the query modules. Each takes a session and a source folder.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (load_queries, audit_queries, report_queries, model_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# The reports that need nothing but the sales of a loaded warehouse, each with the dimensions that it reads.
WAREHOUSE_REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], list[Table]]] = {
    "month-and-zone": (sales.by_month_and_zone, [DIM_CUSTOMER]),
    "calendar": (sales.calendar_rollup, [DIM_TIME]),
    "cube": (sales.cube, [DIM_CUSTOMER, DIM_PRODUCT]),
    "brand-growth": (sales.brand_growth, [DIM_TIME, DIM_PRODUCT]),
    "team-ranking": (salespeople.team_ranking, [DIM_CUSTOMER, DIM_SALESPERSON]),
    "running-sales": (customers.running_sales, [DIM_TIME, DIM_CUSTOMER]),
    "buying-habits": (customers.buying_habits, [DIM_TIME, DIM_CUSTOMER]),
    "retention": (customers.cohort_retention, [DIM_TIME, DIM_CUSTOMER]),
    "abc-classes": (products.abc_classes, [DIM_PRODUCT]),
    "demand": (products.smoothed_demand, [DIM_TIME, DIM_PRODUCT]),
    "amount-quantiles": (estimates.amount_quantiles, [DIM_PRODUCT]),
    "buyer-overlap": (estimates.buyer_overlap, [DIM_CUSTOMER, DIM_PRODUCT]),
}

# The streaming jobs that need nothing but a warehouse, each with the tables that it reads as streams.
STREAMS: dict[str, tuple[Callable[..., DataStreamWriter], tuple[str, ...]]] = {
    "rates": (deliveries.keep_rates_current, ("rate_books",)),
    "pairing": (documents.pair_headers_and_lines, ("invoices", "invoice_lines")),
    "entry-volume": (monitors.watch_entry_volume, ("invoices",)),
    "buying-spells": (monitors.track_buying_spells, ("invoices",)),
    "cancellations": (monitors.alert_on_cancellations, ("invoices", "credit_notes")),
}

# The tables that jobs append to, and that therefore gather small files.
COMPACTABLE_TABLES = (
    *tables.STAR_TABLES,
    tables.REJECTED_WORKBOOK_ROWS,
    tables.REJECTED_LINES,
    tables.REJECTED_SALES,
    tables.REJECTED_FILES,
    tables.SEEN_FILES,
    tables.SEEN_WORKBOOKS,
    tables.LOAD_LOG,
    *tables.RECEIVED_FILES.values(),
    deliveries.RECEIVED_LIVE_RATES,
    deliveries.REJECTED_LIVE_RATES,
    deliveries.ACCEPTED_CONTENTS,
    documents.REJECTED_LIVE_LINES,
    documents.ARRIVED_HEADERS,
    documents.WAITING_LINES,
    documents.PAIRED_LINES,
    monitors.BUYING_SPELLS,
    monitors.ENTERED_TOTALS,
    monitors.CANCELLATIONS,
)
