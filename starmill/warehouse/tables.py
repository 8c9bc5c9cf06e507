"""Table definitions for the star schema, rejected records and ingestion logs."""

from __future__ import annotations

from starmill.warehouse.store import Table

DIM_TIME = Table(
    "DIM_Time",
    {
        "id_time": "bigint",
        "date": "date",
        "day": "int",
        "month": "string",
        "year": "int",
        "tipo_cambio": "double",
        "number_month": "int",
        "quarter": "int",
        # Lineage of the exchange rate. book_id is null for rows from the head office's sheet.
        "book_id": "bigint",
        "row_no": "bigint",
    },
)
DIM_CUSTOMER = Table(
    "DIM_Customer",
    {
        "id_customer": "bigint",
        "card_code": "string",
        "card_name": "string",
        "card_type": "string",
        "country": "string",
        "zone": "string",
    },
)
DIM_PRODUCT = Table(
    "DIM_Product",
    {
        "id_product": "bigint",
        "item_code": "string",
        "item_name": "string",
        "brand": "string",
        "on_hand": "int",
        "avg_price": "decimal(10,2)",
        "card_code": "string",
        "whs_code": "string",
        "whs_name": "string",
    },
)
DIM_SALESPERSON = Table(
    "DIM_SalesPerson",
    {
        "id_sales_person": "bigint",
        "slp_code": "bigint",
        "slp_name": "string",
        "active": "string",
        "gestor": "string",
    },
)
FACT_SALES = Table(
    "FACT_Sales",
    {
        "id_time": "bigint",
        "id_customer": "bigint",
        "id_product": "bigint",
        "id_sales_person": "bigint",
        "quantity": "double",
        "price": "double",
        # Line amount in colones and in dollars. Existing reports depend on these column names.
        "doc_total": "double",
        "doct_total_fc": "double",
        # Lineage, set only for facts from monthly files: batch, delivery and position within the delivery.
        "file_name": "string",
        "file_id": "bigint",
        "period_pos": "int",
        "sale_pos": "int",
        "year": "int",
        "number_month": "int",
    },
    partition_by=("year", "number_month"),
    optional=("file_name", "file_id", "period_pos", "sale_pos"),
)

DIMENSION_IDS = {
    DIM_TIME: "id_time",
    DIM_CUSTOMER: "id_customer",
    DIM_PRODUCT: "id_product",
    DIM_SALESPERSON: "id_sales_person",
}
STAR_TABLES = (*DIMENSION_IDS, FACT_SALES)

REJECTED_RATES = Table(
    "REJECT_RateSheet",
    {
        "row_no": "bigint",
        "fecha": "string",
        "tipocambio_usd_crc": "string",
        "reason": "string",
    },
)
REJECTED_WORKBOOK_ROWS = Table(
    "REJECT_Workbooks", {"book_id": "bigint", **REJECTED_RATES.columns}
)
REJECTED_LINES = Table(
    "REJECT_DocumentLines",
    {
        "kind": "string",
        "doc_entry": "bigint",
        "doc_date": "date",
        "card_code": "string",
        "slp_code": "bigint",
        "item_code": "string",
        "quantity": "double",
        "price": "double",
        "usd": "double",
        "reason": "string",
    },
)
REJECTED_SALES = Table(
    "REJECT_MonthlySales",
    {
        "file_id": "bigint",
        "period_pos": "int",
        "sale_pos": "int",
        "period": "string",
        "item_code": "string",
        "quantity": "double",
        "price": "double",
        "reason": "string",
        # Raw source values.
        "anio": "string",
        "mes": "string",
        "cantidad": "string",
        "precio": "string",
    },
)
REJECTED_FILES = Table(
    "REJECT_MonthlyFiles",
    {
        "file_id": "bigint",
        "file_name": "string",
        "json_text": "string",
        "reason": "string",
    },
)

SEEN_FILES = Table(
    "LOG_MonthlyFiles",
    {
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "period_count": "bigint",
        "sale_count": "bigint",
        "valid_count": "bigint",
    },
)
SEEN_WORKBOOKS = Table(
    "LOG_Workbooks",
    {
        "book_id": "bigint",
        "status": "string",
        "valid_rows": "bigint",
        "bad_dates": "bigint",
        "bad_rates": "bigint",
    },
)
# Files ingested from folders, keyed by source table. Only unnumbered files have a stamp and a digest.
RECEIVED_FILES = {
    table: Table(
        name, dict.fromkeys(["name", "stamp", "digest"], "string"), optional=("digest",)
    )
    for table, name in (
        ("monthly_files", "LOG_ReceivedMonthlyFiles"),
        ("rate_books", "LOG_ReceivedWorkbooks"),
    )
}
LOAD_LOG = Table(
    "LOG_Loads",
    {
        "release": "bigint",
        "source": "string",
        "rows_read": "bigint",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "rows_filtered": "bigint",
    },
)
