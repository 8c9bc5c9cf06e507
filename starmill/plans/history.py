"""Track master data changes between extracts with a column-level change log and SCD Type 2 dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from starmill.functions.amounts import rounded_total
from starmill.operators.frames import union_all
from starmill.operators.staging import run_concurrently, materialize_with_metrics
from starmill.operators.versions import (
    apply_scd2_extract,
    compare_extracts,
    with_version_id,
)
from starmill.plans.gates import LoadError
from starmill.sources.tables import Sources
from starmill.star.dimensions import with_brand_name, build_customer_members
from starmill.warehouse.store import Draft, Release, Table

_VERSION_COLUMNS = {
    "version": "int",
    "version_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
}

# Both dimensions list the business key first, then the version columns, then the tracked attributes.
CUSTOMER_HISTORY = Table(
    "HIST_Customer",
    {
        "card_code": "string",
        **_VERSION_COLUMNS,
        "card_name": "string",
        "country": "string",
        "zone": "string",
    },
)
PRODUCT_HISTORY = Table(
    "HIST_Product",
    {
        "item_code": "string",
        **_VERSION_COLUMNS,
        "item_name": "string",
        "brand": "string",
    },
)
VERSIONED_SALES = Table(
    "HIST_Sales",
    {
        "date": "date",
        **dict.fromkeys(
            ["customer_version_id", "product_version_id", "slp_code"], "bigint"
        ),
        **dict.fromkeys(["quantity", "price", "doc_total", "doct_total_fc"], "double"),
        "year": "int",
        "number_month": "int",
    },
    partition_by=("year", "number_month"),
)
MASTER_CHANGES = Table(
    "LOG_MasterChanges",
    dict.fromkeys(
        ["master", "member_code", "column_name", "change", "old_value", "new_value"],
        "string",
    ),
)

# Release metadata key for the effective date of the most recently applied extracts.
MASTERS_VALID_FROM_KEY = "masters_valid_from"

_MASTERS = {"partner": ("partners", "card_code"), "item": ("articles", "item_code")}
_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def log_master_changes(
    draft: Draft, old_sources: Sources, new_sources: Sources
) -> None:
    """Log column-level differences between two partner and item master extracts, and count members by change type."""
    comparison = union_all(
        compare_extracts(old_sources[table], new_sources[table], key).withColumn(
            "master", lit(master)
        )
        for master, (table, key) in _MASTERS.items()
    )
    metric_keys = [(master, change) for master in _MASTERS for change in _CHANGE_TYPES]
    count_exprs = [
        f"count_if(master = '{master}' AND change = '{change}')"
        for master, change in metric_keys
    ]
    members, counts = materialize_with_metrics(comparison, *count_exprs)
    for (master, change), count in zip(metric_keys, counts):
        draft.report(master, **{change: count})
    changes = members.select("*", inline("differences")).hint("rebalance")
    draft.report(MASTER_CHANGES.name, rows=draft.replace(MASTER_CHANGES, changes))


def apply_master_extracts(
    draft: Draft, sources: Sources, effective_date: date | None
) -> None:
    """Idempotently apply customer and product extracts as SCD Type 2 versions valid from ``effective_date``."""
    if draft.has(CUSTOMER_HISTORY) and (
        effective_date is None
        or effective_date.isoformat() < draft.marks.get(MASTERS_VALID_FROM_KEY, "")
    ):
        raise LoadError(
            "later extracts need a change date, and none before that of the last ones"
        )

    def apply_extract(table: Table, incoming: DataFrame) -> None:
        key, *tracked_columns = [
            name for name in table.columns if name not in _VERSION_COLUMNS
        ]
        versions = apply_scd2_extract(
            draft.read(table), incoming, key, tracked_columns, effective_date
        )
        draft.report(table.name, rows=draft.replace(table, versions))

    run_concurrently(
        draft.spark,
        lambda: apply_extract(
            CUSTOMER_HISTORY,
            build_customer_members(sources["partners"], sources["code_lists"]),
        ),
        lambda: apply_extract(
            PRODUCT_HISTORY, with_brand_name(sources["articles"], sources["code_lists"])
        ),
    )
    if effective_date:
        draft.marks[MASTERS_VALID_FROM_KEY] = effective_date.isoformat()


def store_versioned_sales(draft: Draft, sales: DataFrame) -> None:
    """Write sales with the customer and product versions valid on each sale date. Raise if a version is missing."""
    with_customers = with_version_id(
        sales, draft.read(CUSTOMER_HISTORY), "card_code", "customer_version_id"
    )
    versioned = with_version_id(
        with_customers, draft.read(PRODUCT_HISTORY), "item_code", "product_version_id"
    )
    draft.report(VERSIONED_SALES.name, rows=draft.replace(VERSIONED_SALES, versioned))
    orphan_count = (
        draft.read(VERSIONED_SALES)
        .filter("customer_version_id IS NULL OR product_version_id IS NULL")
        .count()
    )
    if orphan_count:
        raise LoadError(
            f"{orphan_count} facts find no version of their customer or product"
        )


def aggregate_sales_by_version(release: Release) -> DataFrame:
    """Return the fact count and USD total for every customer and product version."""

    def aggregate_dimension(dimension: str, table: Table) -> DataFrame:
        key_column, name_column, *_ = [
            column for column in table.columns if column not in _VERSION_COLUMNS
        ]
        grouped_facts = release.read(VERSIONED_SALES).groupBy(
            col(f"{dimension}_version_id").alias("version_id")
        )
        totals = grouped_facts.agg(
            F.count("*").alias("facts"), rounded_total("doct_total_fc").alias("usd")
        )
        versions = release.read(table).withColumnsRenamed(
            {key_column: "member_code", name_column: "member_name"}
        )
        return versions.join(totals, "version_id", "left").withColumn(
            "dimension", lit(dimension)
        )

    summaries = [
        aggregate_dimension("customer", CUSTOMER_HISTORY),
        aggregate_dimension("product", PRODUCT_HISTORY),
    ]
    columns = [
        "dimension",
        "member_code",
        *_VERSION_COLUMNS,
        "member_name",
        "country",
        "zone",
        "brand",
        "facts",
        "usd",
    ]
    return (
        union_all(summaries, fill_missing=True)
        .select(*columns)
        .fillna({"facts": 0, "usd": 0.0})
    )
