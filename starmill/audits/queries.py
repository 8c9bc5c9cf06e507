"""Entry points that run each audit against a source directory.

Audits that persist their results write to the warehouse at ``target_dir`` or, if it is omitted, to a new
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.audits import (
    deliveries,
    documents,
    loads,
    masters,
    prices,
    profile,
    rates,
    sampling,
)
from starmill.operators.staging import stage
from starmill.sources.monthly_sales import (
    get_parsed_sales,
    summarize_file_status,
    get_malformed_files,
    parse_monthly_files,
    get_valid_sales,
)
from starmill.sources.tables import OPERATIONAL_TABLES, Sources
from starmill.star.dimensions import IS_CUSTOMER, Dimensions
from starmill.star.documents import (
    read_all_headers,
    read_all_lines,
    get_document_lines,
    match_documents,
    get_rejected_lines,
    get_lines_missing_rate,
)
from starmill.star.rates import (
    get_rejected_quotes,
    parse_sheet_quotes,
    build_time_members,
    get_valid_quotes,
    parse_workbook_quotes,
    summarize_workbook_status,
)
from starmill.star.summaries import (
    SALE_POSITION,
    match_monthly_rates,
    get_rejected_sales,
)
from starmill.star.views import union_sales, compute_document_subtotals, summary_sales
from starmill.warehouse.store import open_warehouse, store_table
from starmill.warehouse.tables import (
    LOAD_LOG,
    REJECTED_FILES,
    REJECTED_LINES,
    REJECTED_RATES,
    REJECTED_SALES,
)


def validate_rate_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each delivered workbook can be loaded, and count its valid and invalid rows."""
    return summarize_workbook_status(
        parse_workbook_quotes(Sources(spark, source_dir)["rate_books"])
    )


def audit_rate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dates with conflicting rates in the delivered workbooks."""
    return rates.find_rate_conflicts(
        get_valid_quotes(
            parse_workbook_quotes(Sources(spark, source_dir)["rate_books"])
        )
    )


def flag_rate_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dates whose rate is an outlier for the month, with the resulting misstatement in CRC."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    sales = union_sales(
        compute_document_subtotals(sources, dimensions),
        summary_sales(sources, dimensions),
    )
    return rates.find_rate_outliers(dimensions.time, sales)


def find_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the date ranges without a rate, with the line count and USD amount that each blocks from loading."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    return rates.rate_gaps(
        dimensions.time, get_lines_missing_rate(match_documents(sources, dimensions))
    )


def quarantine_rate_rows(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine rate sheet rows that lack a valid date or rate, preserving their raw cell values."""
    quotes = parse_sheet_quotes(Sources(spark, source_dir).as_stored("rate_sheet"))
    return store_table(get_rejected_quotes(quotes), REJECTED_RATES, target_dir)


def read_monthly_sales(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse the monthly files into one typed, validated row per sale, and quarantine malformed files."""
    raw_cols = ["anio", "mes", "cantidad", "precio"]
    parsed = stage(
        parse_monthly_files(Sources(spark, source_dir)["monthly_files"]).drop(*raw_cols)
    )
    store_table(get_malformed_files(parsed), REJECTED_FILES, target_dir)
    sales = get_parsed_sales(parsed)
    return sales.select(
        *SALE_POSITION,
        "year",
        "number_month",
        "item_code",
        "quantity",
        "price",
        "status",
    )


def validate_monthly_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each delivered monthly file is usable, and count its periods and sales."""
    return summarize_file_status(
        parse_monthly_files(Sources(spark, source_dir)["monthly_files"])
    ).drop("file_name")


def find_copied_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the monthly files that duplicate an earlier delivery, with the USD amount a load would double-count."""
    sources = Sources(spark, source_dir)
    return deliveries.find_duplicate_deliveries(
        sources["monthly_files"],
        build_time_members(parse_sheet_quotes(sources["rate_sheet"])),
    )


def quarantine_json_sales(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine monthly sales that cannot be loaded as facts. The stored table also keeps their raw values."""
    sources = Sources(spark, source_dir)
    dim_time = build_time_members(parse_sheet_quotes(sources["rate_sheet"]))
    rejects = get_rejected_sales(
        match_monthly_rates(
            get_parsed_sales(parse_monthly_files(sources["monthly_files"])), dim_time
        )
    )
    stored = store_table(rejects, REJECTED_SALES, target_dir)
    return stored.select(
        *SALE_POSITION, "period", "item_code", "quantity", "price", "reason"
    )


def sign_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage invoice and credit note lines as one table, with credit note values negated."""
    return get_document_lines(Sources(spark, source_dir))


def quarantine_document_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine document lines that fail a dimension lookup, with the reason and the USD amount not loaded."""
    sources = Sources(spark, source_dir)
    rejects = get_rejected_lines(
        match_documents(sources, Dimensions.from_sources(sources))
    )
    return store_table(rejects, REJECTED_LINES, target_dir)


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, for each dimension, the document lines with a null or orphaned foreign key."""
    sources = Sources(spark, source_dir)
    return loads.count_orphan_keys(
        get_document_lines(sources), Dimensions.from_sources(sources)
    )


def reconcile_json_with_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly files with documents per item and month to find where the two sources overlap."""
    sources = Sources(spark, source_dir)
    return loads.reconcile_sales_sources(
        get_document_lines(sources),
        get_valid_sales(parse_monthly_files(sources["monthly_files"])),
    )


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the operational tables."""
    sources = Sources(spark, source_dir)
    return profile.profile_columns(
        {table: sources[table] for table in OPERATIONAL_TABLES}
    )


def find_unmatched_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """List headers without lines and lines without a header, neither of which is ever loaded."""
    sources = Sources(spark, source_dir)
    return documents.unmatched_documents(
        read_all_headers(sources), read_all_lines(sources)
    )


def find_document_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """List gaps in the document number sequence, which may indicate lost or deleted documents."""
    return documents.find_number_gaps(read_all_headers(Sources(spark, source_dir)))


def reconcile_header_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the documents whose USD header total does not match the sum of their lines."""
    sources = Sources(spark, source_dir)
    return documents.find_header_total_mismatches(
        read_all_headers(sources), read_all_lines(sources)
    )


def find_duplicate_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate invoices entered under a different document number."""
    sources = Sources(spark, source_dir)
    return documents.duplicate_invoices(sources["invoices"], sources["invoice_lines"])


def measure_late_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how long after month end documents were still entered, to show when each month can be closed."""
    return documents.summarize_late_entries(
        read_all_headers(Sources(spark, source_dir))
    )


def flag_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the invoice lines whose price is an outlier relative to their item's median."""
    return prices.find_price_outliers(Sources(spark, source_dir)["invoice_lines"])


def suggest_code_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the unknown item and partner codes in documents, with suggested corrections."""
    sources = Sources(spark, source_dir)
    items = masters.code_repairs(
        read_all_lines(sources), sources["articles"], "item_code"
    )
    partners = masters.code_repairs(
        read_all_headers(sources), sources["partners"], "card_code"
    )
    return items.selectExpr("'item' AS code_kind", "*").unionByName(
        partners.selectExpr("'partner' AS code_kind", "*")
    )


def find_repairable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the rejected document lines that would load with the suggested codes, and their amounts."""
    sources = Sources(spark, source_dir)
    dimensions = Dimensions.from_sources(sources)
    rejects = get_rejected_lines(match_documents(sources, dimensions))
    return masters.repairable_lines(rejects, sources["partners"], dimensions)


def cluster_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customer records that refer to the same business, using fuzzy name matching."""
    return masters.cluster_customers(
        Sources(spark, source_dir)["partners"].filter(IS_CUSTOMER)
    )


def sample_invoices_for_audit(
    spark: SparkSession, source_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of invoices, stratified by salesperson."""
    return sampling.sample_per_salesperson(
        Sources(spark, source_dir)["invoices"], size, seed
    )
