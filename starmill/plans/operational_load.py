"""Load the three master dimensions and the invoice and credit note facts from the operational tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starmill.operators.members import upsert_members, get_new_members, replace_members
from starmill.operators.sizing import small_tasks
from starmill.operators.staging import run_concurrently
from starmill.plans.corrections import merge_item_master
from starmill.plans.gates import LoadError, require_no_orphans
from starmill.sources.tables import OPERATIONAL_TABLES, Sources
from starmill.star.dimensions import (
    Dimensions,
    build_customer_members,
    build_product_members,
    build_salesperson_members,
)
from starmill.star.documents import (
    DOCUMENT_KEY,
    read_all_headers,
    read_all_lines,
    get_entry_ranges_by_kind,
    match_headers,
    match_lines,
    match_rejects,
    filter_by_entry_ranges,
)
from starmill.warehouse.outcomes import append_by_outcome
from starmill.warehouse.store import Draft, Release, Warehouse
from starmill.warehouse.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALESPERSON,
    FACT_SALES,
    RECEIVED_FILES,
    REJECTED_FILES,
    REJECTED_LINES,
    REJECTED_SALES,
    SEEN_FILES,
)

# Release metadata key for the watermark of each document kind: the latest entry time and highest document number.
DOCUMENT_WATERMARK_KEY = "documents_loaded_through"
# Release metadata key for the line count of those documents at load time.
PROCESSED_LINES_KEY = "document_lines_taken"

_OUTCOME_CONDITIONS = {
    "loaded": "reason IS NULL",
    "rejected": "reason <> 'no_header'",
    "filtered": "reason = 'no_header'",
}


def load_customers(draft: Draft, sources: Sources) -> None:
    """Insert new customers into the dimension. Existing customers are never updated or deleted."""
    incoming = build_customer_members(sources["partners"], sources["code_lists"])
    members = get_new_members(
        draft.read(DIM_CUSTOMER), incoming, ["card_code"], "id_customer"
    )
    draft.report("partners", loaded=draft.append(DIM_CUSTOMER, members))


def load_products(draft: Draft, sources: Sources) -> None:
    """Overwrite the product dimension with the item master. Retained products keep their surrogate keys."""
    incoming = build_product_members(
        sources["articles"], sources["article_prices"], sources["code_lists"]
    )
    members = replace_members(
        draft.read(DIM_PRODUCT), incoming, ["item_code"], "id_product"
    )
    draft.report("articles", loaded=draft.replace(DIM_PRODUCT, members))


def load_salespeople(draft: Draft, sources: Sources) -> None:
    """Overwrite the salesperson dimension with active salespeople. Retained members keep their surrogate keys."""
    incoming = build_salesperson_members(sources["salespeople"])
    members = replace_members(
        draft.read(DIM_SALESPERSON), incoming, ["slp_code"], "id_sales_person"
    )
    draft.report("salespeople", loaded=draft.replace(DIM_SALESPERSON, members))


def merge_salespeople(draft: Draft, sources: Sources) -> None:
    """Upsert active salespeople. Former salespeople are retained because facts reference them."""
    incoming = build_salesperson_members(sources["salespeople"])
    members = upsert_members(
        draft.read(DIM_SALESPERSON), incoming, ["slp_code"], "id_sales_person"
    )
    draft.report(DIM_SALESPERSON.name, rows=draft.replace(DIM_SALESPERSON, members))


def load_masters(draft: Draft, sources: Sources) -> None:
    """Load the customer, product and salesperson dimensions concurrently."""
    run_concurrently(
        draft.spark,
        lambda: load_customers(draft, sources),
        lambda: load_products(draft, sources),
        lambda: load_salespeople(draft, sources),
    )


def load_all_documents(draft: Draft, sources: Sources) -> None:
    """Run a full refresh of the fact table from all document lines.

    This also deletes facts from monthly files, so file tracking is reset to allow reloading them.
    """
    draft.clear(
        FACT_SALES,
        REJECTED_LINES,
        SEEN_FILES,
        REJECTED_FILES,
        REJECTED_SALES,
        RECEIVED_FILES["monthly_files"],
    )
    draft.marks.pop(DOCUMENT_WATERMARK_KEY, None)
    load_new_documents(draft, sources)


def load_new_documents(
    draft: Draft, sources: Sources, entered_before: datetime | None = None
) -> None:
    """Append documents entered since the last load and before ``entered_before``.

    The watermark uses entry time rather than posting date to capture backdated documents. A document number above
    the watermark also counts as new, for sources with coarse timestamps. Facts are appended as new files in
    their month partitions; existing files are not rewritten.

    Facts have no source line key, so lines arriving after their document was loaded cannot be distinguished from
    loaded ones. A line count check detects them and raises to prevent data loss; a full refresh loads them.
    """
    watermarks = draft.marks.setdefault(DOCUMENT_WATERMARK_KEY, {})
    is_new = lit(True)
    for kind, watermark in watermarks.items():
        exceeds_watermark = f"entered_at > TIMESTAMP_NTZ '{watermark['entered_at']}' OR doc_entry > {watermark['doc_entry']}"
        is_new &= expr(f"kind <> '{kind}' OR {exceeds_watermark}")
    processed_count = (
        _count_processed_lines(
            draft, sources, read_all_headers(sources).filter(~is_new)
        )
        if watermarks
        else 0
    )
    headers = read_all_headers(sources).filter(is_new)
    if entered_before:
        headers = headers.filter(
            f"entered_at < TIMESTAMP_NTZ '{entered_before.isoformat()}'"
        )
    entry_ranges = get_entry_ranges_by_kind(
        headers, F.max("entered_at").alias("latest")
    )

    dimensions = Dimensions.from_release(draft)
    matched_lines = match_lines(
        read_all_lines(sources), match_headers(headers, dimensions), dimensions
    )
    if watermarks or entered_before:
        # Lines have no entry time, so exclude other batches by document number range and header match.
        matched_lines = filter_by_entry_ranges(matched_lines, entry_ranges).filter(
            "has_header"
        )
    # Each write task creates its own files, so smaller tasks would produce too many small files.
    with small_tasks(read_all_lines(sources), megabytes=32):
        draft.marks[PROCESSED_LINES_KEY] = processed_count + _append_lines(
            draft, matched_lines
        )

    for entry_range in entry_ranges:
        batch_watermark = {
            "entered_at": entry_range.latest.isoformat(),
            "doc_entry": entry_range.highest,
        }
        previous_watermark = watermarks.get(entry_range.kind, batch_watermark)
        watermarks[entry_range.kind] = {
            name: max(value, previous_watermark[name])
            for name, value in batch_watermark.items()
        }


def retry_rejected_lines(draft: Draft) -> None:
    """Load quarantined document lines whose missing dimension member or exchange rate is now available."""
    rejected_lines = draft.read(REJECTED_LINES)
    draft.clear(REJECTED_LINES)
    _append_lines(draft, match_rejects(rejected_lines, Dimensions.from_release(draft)))


def refresh_operational(warehouse: Warehouse, sources: Sources) -> Release:
    """Reload the three master dimensions and then the document facts, as one release."""
    sources.check(OPERATIONAL_TABLES)
    draft = warehouse.draft()
    load_masters(draft, sources)
    load_all_documents(draft, sources)
    require_no_orphans(draft)
    return draft.publish()


def run_incremental_load(
    warehouse: Warehouse, sources: Sources, entered_before: datetime | None = None
) -> Release:
    """Run the daily load: merge dimension members and append new documents as one release, with no deletes."""
    sources.check(OPERATIONAL_TABLES)
    draft = warehouse.draft()
    run_concurrently(
        draft.spark,
        lambda: load_customers(draft, sources),
        lambda: merge_item_master(draft, sources),
        lambda: merge_salespeople(draft, sources),
    )
    load_new_documents(draft, sources, entered_before)
    return draft.publish()


def _count_processed_lines(
    draft: Draft, sources: Sources, loaded_headers: DataFrame
) -> int:
    """Count the current source lines of loaded documents. Raise if the count has grown since they were loaded."""
    line_counts = (
        read_all_lines(sources)
        .groupBy(*DOCUMENT_KEY)
        .count()
        .join(loaded_headers, DOCUMENT_KEY, "left_semi")
    )
    current_count = line_counts.agg(F.sum("count")).first()[0] or 0
    if (
        late_count := current_count
        - draft.marks.get(PROCESSED_LINES_KEY, current_count)
    ) > 0:
        raise LoadError(
            f"{late_count} lines came after their documents were loaded; refresh the facts to take them in"
        )
    return current_count


def _append_lines(draft: Draft, matched_lines: DataFrame) -> int:
    """Write facts and rejects in one pass and return the total written. Lines without a header are only reported."""
    conditions = {
        f"{kind}_lines {outcome}": f"kind = '{kind}' AND {condition}"
        for kind in ("invoice", "credit")
        for outcome, condition in _OUTCOME_CONDITIONS.items()
    }
    counts = append_by_outcome(
        draft,
        matched_lines,
        FACT_SALES,
        REJECTED_LINES,
        conditions,
        _OUTCOME_CONDITIONS["filtered"],
    )
    for source, outcome in map(str.split, conditions):
        draft.report(source, **{outcome: counts[f"{source} {outcome}"]})
    draft.report(
        "document_lines",
        loaded=counts[FACT_SALES.name],
        rejected=counts[REJECTED_LINES.name],
    )
    return counts[FACT_SALES.name] + counts[REJECTED_LINES.name]
