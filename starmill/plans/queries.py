"""Entry points that each run a load from a source directory and return the resulting rows.

``target_dir`` is the warehouse directory. If omitted, the load is a dry run that writes to a new directory under
``spark.checkpoint.dir``, previewing the result without modifying a live warehouse.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.functions.amounts import fact_totals, rounded_total, total
from starmill.operators.frames import union_all
from starmill.operators.members import get_new_members
from starmill.operators.staging import run_concurrently
from starmill.plans import corrections, history
from starmill.plans.operational_load import (
    load_all_documents,
    load_customers,
    load_new_documents,
    load_products,
    load_salespeople,
    refresh_operational,
    retry_rejected_lines,
)
from starmill.plans.time_load import load_rate_sheet
from starmill.sources.monthly_sales import parse_monthly_files, get_valid_sales
from starmill.sources.tables import (
    LATER_TABLES,
    MASTER_TABLES,
    OPERATIONAL_TABLES,
    Sources,
)
from starmill.star.documents import union_invoices_and_credits
from starmill.star.summaries import SALE_POSITION
from starmill.star.views import (
    FACT_COLUMNS,
    document_sales,
    read_sales_for_month,
    read_stored_sales,
)
from starmill.warehouse.store import Release, Table, Warehouse, open_warehouse
from starmill.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALESPERSON,
    DIM_TIME,
    FACT_SALES,
    REJECTED_LINES,
    REJECTED_SALES,
    STAR_TABLES,
)

log = logging.getLogger(__name__)

PRODUCT_KEYS = Table(
    "KEY_Product", {"item_code": "string", "id_product": "bigint", "load_no": "int"}
)

_MONTH_COLUMNS = ["year", "number_month"]


def load_time_dimension(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Clean the rate sheet and load it into the time dimension, one row per valid sheet row."""
    with open_warehouse(spark, target_dir).update() as draft:
        load_rate_sheet(draft, Sources(spark, source_dir).as_stored("rate_sheet"))
    return _move_key_first(
        draft.read(DIM_TIME)
        .filter("book_id IS NULL AND row_no IS NOT NULL")
        .drop("book_id"),
        "row_no",
    )


def load_customer_dimension(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Insert new customers from the partner master into the customer dimension."""
    sources = Sources(spark, source_dir).check(["partners", "code_lists"])
    with open_warehouse(spark, target_dir).update() as draft:
        load_customers(draft, sources)
    return _move_key_first(draft.read(DIM_CUSTOMER), "card_code")


def upsert_rate_corrections(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert workbook rates into the time dimension and return the action taken for each date."""
    warehouse = open_warehouse(spark, target_dir)
    sources = Sources(spark, source_dir).check(["rate_books"])
    if not warehouse.current().has(DIM_TIME):
        load_time_dimension(spark, source_dir, warehouse.root)
    before = warehouse.current()
    with warehouse.update() as after:
        corrections.upsert_rates(after, sources["rate_books"])
    return corrections.compare_rates(before, after)


def load_dimension_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    change_date: date = date(2025, 7, 1),
) -> DataFrame:
    """Apply the later master extracts as SCD Type 2 versions, so that past sales keep their zone and brand."""
    warehouse = open_warehouse(spark, target_dir)
    sources = Sources(spark, source_dir).check([*OPERATIONAL_TABLES, "rate_sheet"])
    later_sources = _with_later_masters(sources)
    if not warehouse.current().has(history.CUSTOMER_HISTORY):
        with warehouse.update() as draft:
            history.apply_master_extracts(draft, sources, None)
    with warehouse.update() as draft:
        history.apply_master_extracts(draft, later_sources, change_date)
        history.store_versioned_sales(draft, document_sales(sources))
    return history.aggregate_sales_by_version(draft)


def capture_master_changes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Log every value that was added, removed or changed between two extracts of the partner and item masters."""
    sources = Sources(spark, source_dir).check(["partners", "articles"])
    with open_warehouse(spark, target_dir).update() as draft:
        history.log_master_changes(draft, sources, _with_later_masters(sources))
    return draft.read(history.MASTER_CHANGES)


def assign_surrogate_keys(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the item master's codes, then to new item codes found in monthly sales."""
    warehouse = open_warehouse(spark, target_dir)
    sources = Sources(spark, source_dir).check(["articles", "monthly_files"])
    batches = (
        sources["articles"],
        get_valid_sales(parse_monthly_files(sources["monthly_files"])),
    )
    for load_no, batch in enumerate(batches, start=1):
        incoming = (
            batch.select("item_code").distinct().withColumn("load_no", lit(load_no))
        )
        with warehouse.update() as draft:
            draft.append(
                PRODUCT_KEYS,
                get_new_members(
                    draft.read(PRODUCT_KEYS), incoming, ["item_code"], "id_product"
                ),
            )
    return warehouse.read(PRODUCT_KEYS)


def _with_later_masters(sources: Sources) -> Sources:
    names = {
        table: later_table
        for table, later_table in LATER_TABLES.items()
        if table in MASTER_TABLES
    }
    return sources.check(names.values()).with_tables(
        **{table: sources[later_table] for table, later_table in names.items()}
    )


def _move_key_first(members: DataFrame, key: str) -> DataFrame:
    return members.selectExpr(key, f"* EXCEPT ({key})")


def _summarize_tables(release: Release) -> DataFrame:
    """Return the row count of each star schema table, plus USD and CRC totals for the fact table."""
    totals = [
        "coalesce(sum(doct_total_fc), 0) AS usd",
        "coalesce(sum(doc_total), 0) AS crc",
    ]
    null_totals = ["CAST(NULL AS double) AS usd", "CAST(NULL AS double) AS crc"]
    return union_all(
        release.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(1) AS row_count",
            *(totals if table is FACT_SALES else null_totals),
        )
        for table in STAR_TABLES
    )
