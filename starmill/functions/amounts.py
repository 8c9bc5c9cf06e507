"""Totals, ratios and conversions of amounts. An ``amount`` is a column name or a SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when

DECIMALS = 4
EXACT_AMOUNT = f"decimal(27,{DECIMALS})"


def total(amount: str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return expr(_total_sql(amount))


def round_amount(amount: str) -> Column:
    """Round an amount to reporting precision, so that summation order cannot affect ties.

    Halves round away from zero. The epsilon covers values that floating-point error leaves just short of a half.
    """
    return expr(
        f"rint(({amount}) * 1e{DECIMALS} + signum({amount}) * 1e-6) / 1e{DECIMALS} + 0D"
    )


def rounded_total(amount: str) -> Column:
    """Return :func:`total` rounded to reporting precision."""
    return round_amount(_total_sql(amount))


def fact_totals(facts: str = "facts") -> list[Column]:
    """Return the aggregates most summaries share: fact count, USD total and CRC total.

    ``facts`` is the column or expression giving the number of facts each row represents.
    """
    return [
        expr(f"sum({facts}) AS facts"),
        total("doct_total_fc").alias("usd"),
        total("doc_total").alias("crc"),
    ]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def truncate_toward_zero(number: Column) -> Column:
    """Truncate a double toward zero without risking integer overflow."""
    return number - number % 1


def checked_cast(col_name: str, data_type: str) -> Column:
    """Cast a column, failing the job on a value that does not fit, with or without ANSI mode."""
    value = col(col_name)
    error_message = concat(
        lit(f"{col_name} does not fit {data_type}: "), value.cast("string")
    )
    return when(
        value.isNotNull(),
        coalesce(value.try_cast(data_type), raise_error(error_message)),
    )


def _total_sql(amount: str) -> str:
    return f"coalesce(sum({amount}), 0D)"
