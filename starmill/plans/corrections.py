"""Apply exchange rate corrections and late-arriving item master data to a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from starmill.operators.members import upsert_members, replace_members
from starmill.operators.staging import materialize
from starmill.plans.time_load import received_workbooks
from starmill.sources.tables import Sources
from starmill.sources.workbooks import RATE_SHEET_NAME
from starmill.star.dimensions import build_product_members
from starmill.star.rates import get_daily_rates, build_time_members
from starmill.warehouse.store import Draft, Release
from starmill.warehouse.tables import DIM_PRODUCT, DIM_TIME, FACT_SALES


def upsert_rates(
    draft: Draft,
    workbooks: DataFrame,
    sheet_name: str = RATE_SHEET_NAME,
    day_first: bool = False,
) -> None:
    """Upsert workbook rates into the time dimension, deduplicating by date.

    The latest workbook takes precedence regardless of arrival order, and existing dates keep their surrogate keys.
    Superseded rows are dropped unless facts still reference them; :func:`restate_facts` updates those references.
    """
    dim_time = draft.read(DIM_TIME)
    current_rates = get_daily_rates(dim_time)
    superseded = dim_time.join(current_rates, "id_time", "left_anti")
    with received_workbooks(draft, workbooks, sheet_name, day_first) as quotes:
        latest_rates = materialize(
            get_daily_rates(
                dim_time.drop("id_time").unionByName(build_time_members(quotes))
            )
        )
    # Include superseded rows with a null date so that their surrogate keys are not reused.
    existing = current_rates.unionByName(
        superseded.select("id_time"), allowMissingColumns=True
    )
    merged = replace_members(existing, latest_rates, ["date"], "id_time")
    referenced = superseded.join(
        draft.read(FACT_SALES).select("id_time").distinct(), "id_time", "left_semi"
    )
    draft.report(
        DIM_TIME.name, rows=draft.replace(DIM_TIME, merged.unionByName(referenced))
    )


def compare_rates(before: Release, after: Release) -> DataFrame:
    """Compare daily rates with an earlier release, labelling each date ``inserted``, ``updated`` or ``unchanged``."""
    previous_rates = get_daily_rates(before.read(DIM_TIME)).selectExpr(
        "date", "tipo_cambio AS old_rate"
    )
    old_rate = col("old_rate")
    new_rate = col("tipo_cambio")
    action = (
        when(old_rate.isNull(), "inserted")
        .when(old_rate != new_rate, "updated")
        .otherwise("unchanged")
    )
    comparison = get_daily_rates(after.read(DIM_TIME)).join(
        previous_rates, "date", "left"
    )
    return comparison.select(
        "date", "id_time", old_rate, new_rate, "book_id", action.alias("action")
    )


def restate_facts(draft: Draft) -> None:
    """Recompute CRC amounts for facts whose exchange rate changed, rewriting only the affected month partitions.

    Stale facts are detected from their stored amounts, so one run applies any number of
    corrections and the operation is idempotent.
    """
    dim_time = draft.read(DIM_TIME)
    rates = dim_time.select("id_time", "date").join(
        get_daily_rates(dim_time).selectExpr(
            "date", "id_time AS current_id", "tipo_cambio"
        ),
        "date",
    )
    is_stale = "id_time <> current_id OR NOT doc_total <=> doct_total_fc * tipo_cambio"
    affected = draft.take_out(
        FACT_SALES, lambda facts: facts.join(rates, "id_time").filter(is_stale)
    )
    restated = affected.join(rates, "id_time", "left").withColumns(
        {
            "id_time": expr("coalesce(current_id, id_time)"),
            "doc_total": expr("coalesce(doct_total_fc * tipo_cambio, doc_total)"),
        }
    )
    draft.report(FACT_SALES.name, rewritten=draft.append(FACT_SALES, restated))


def merge_item_master(draft: Draft, sources: Sources) -> None:
    """Upsert the item master into the product dimension.

    Members inferred from sales get their real attributes and keep their surrogate keys, so their
    facts need no update. Products missing from the master are left unchanged.
    """
    incoming = build_product_members(
        sources["articles"], sources["article_prices"], sources["code_lists"]
    )
    merged = upsert_members(
        draft.read(DIM_PRODUCT), incoming, ["item_code"], "id_product"
    )
    draft.report(DIM_PRODUCT.name, rows=draft.replace(DIM_PRODUCT, merged))
