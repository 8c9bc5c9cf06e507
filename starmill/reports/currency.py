"""Exchange rate effects on sales priced in US dollars (USD) and reported in colones (CRC).

The rate calendar has one row per date regardless of the number of quotes, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from starmill.functions.amounts import fact_totals
from starmill.star.rates import get_daily_rates, build_rate_calendar

_MONTH_COLUMNS = ["year", "number_month"]


def convert_at_last_known_rate(lines: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Convert lines to CRC with an as-of join to the latest rate on or before ``doc_date``, regardless of its age."""
    # Clamp dates to the last day of the rate calendar to keep this an equi-join.
    keyed_lines = lines.withColumn(
        "last_day", dim_time.agg(F.max("date")).scalar()
    ).selectExpr(
        "kind",
        "doc_entry",
        "doc_date",
        "item_code",
        "usd",
        "if(doc_date > last_day, last_day, doc_date) AS date",
    )
    lines_with_rates = keyed_lines.join(
        build_rate_calendar(dim_time), "date", "left"
    ).drop("date", "age_days")
    return lines_with_rates.selectExpr("*", "usd * tipo_cambio AS crc")


def compare_monthly_rate_methods(
    valid_sales: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Convert each month's summary sales to CRC at its first, last, mean, lowest and highest rate."""
    rate_exprs = {
        "first": "min_by(tipo_cambio, date)",
        "last": "max_by(tipo_cambio, date)",
        "mean": "avg(tipo_cambio)",
        "low": "min(tipo_cambio)",
        "high": "max(tipo_cambio)",
    }
    monthly_rates = (
        get_daily_rates(dim_time)
        .groupBy(*_MONTH_COLUMNS)
        .agg(
            F.expr("CAST(count(1) AS int) AS rate_days"),
            F.expr("min(date) AS first_date"),
            *[
                F.expr(f"{expr} AS {method}_rate")
                for method, expr in rate_exprs.items()
            ],
        )
    )
    monthly_usd = valid_sales.groupBy(*_MONTH_COLUMNS).agg(
        F.expr("sum(quantity * price) AS usd")
    )
    return monthly_usd.join(monthly_rates, _MONTH_COLUMNS).selectExpr(
        *_MONTH_COLUMNS,
        "rate_days",
        "first_date",
        "usd",
        *[f"usd * {method}_rate AS crc_{method}" for method in rate_exprs],
    )


def compute_constant_currency_sales(sales: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return monthly CRC sales per brand, both as reported and at the mean rate of the same month in the prior year."""
    shifted_rates = get_daily_rates(dim_time).withColumn("year", col("year") + 1)
    prior_rates = shifted_rates.groupBy(*_MONTH_COLUMNS).agg(
        avg("tipo_cambio").alias("prior_rate")
    )
    totals = (
        sales.groupBy(*_MONTH_COLUMNS, "brand")
        .agg(*fact_totals())
        .drop("facts")
        .join(prior_rates, _MONTH_COLUMNS, "left")
    )
    return totals.selectExpr(
        "*", "usd * prior_rate AS crc_constant", "crc - usd * prior_rate AS rate_effect"
    )


def compute_exchange_gains(invoices: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return each invoice's exchange gain or loss in CRC between its posting date and due date."""
    rates = build_rate_calendar(dim_time).select("date", "tipo_cambio")
    return (
        invoices.join(rates.toDF("doc_date", "posting_rate"), "doc_date", "left")
        .join(rates.toDF("doc_due_date", "due_rate"), "doc_due_date", "left")
        .selectExpr(
            "doc_entry",
            "card_code",
            "doc_total_fc",
            "posting_rate",
            "due_rate",
            "doc_total_fc * (due_rate - posting_rate) AS gain_crc",
        )
    )
