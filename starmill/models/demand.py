"""Demand forecasting and price elasticity by brand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
)

from starmill.audits.prices import (
    classify_prices,
    compute_median_prices,
    filter_priced_lines,
)
from starmill.functions.amounts import safe_ratio, total
from starmill.functions.dates import month_index
from starmill.operators.staging import materialize

# Weight of the seasonality pooled across all brands, in years of a brand's own history.
_POOLED_YEARS = 1


def forecast_brand_units(
    sales: DataFrame, first_month: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast each brand's net units for up to twelve months from ``first_month``, using only earlier data.

    A month's forecast is the brand's trailing twelve-month mean, multiplied by the ratio of that
    calendar month to the corresponding mean in earlier years. This ratio captures both seasonality
    and trend. ``actual`` holds the units sold, and ``last_known`` those of the month before ``first_month``.
    """
    if not 1 <= horizon_months <= 12:
        raise ValueError("the forecast reaches from one to twelve months ahead")
    start = lit(first_month.replace(day=1))
    # Offsets are relative to the first forecast month, so historical months are negative.
    month_offset = month_index("date") - month_index(start)
    monthly = materialize(
        sales.groupBy("brand", month_offset.alias("ahead")).agg(
            total("quantity").alias("units")
        )
    )
    # Split history into years aligned to the forecast start; ``step`` is the month's index within its year.
    history = monthly.filter("ahead < 0").withColumns(
        {
            "known_months": -monthly.agg(F.min("ahead")).scalar(),
            "years_back": expr("(11 - ahead) DIV 12"),
            "step": expr("pmod(ahead, 12)"),
        }
    )
    levels = history.groupBy("brand", "years_back", "known_months").agg(
        expr("greatest(sum(units), 0) / least(known_months, 12) AS level"),
        total("if(ahead = -1, units, NULL)").alias("last_known"),
    )
    steps = explode(lit(list(range(horizon_months)))).alias("step")
    forecast_inputs = (
        levels.groupBy("brand")
        .agg(
            total("if(years_back = 1, level, NULL)").alias("level"),
            F.sum("last_known").alias("last_known"),
        )
        .select("*", steps)
        .join(
            _build_seasonal_history(history, levels.select("*", steps)),
            ["brand", "step"],
            "left",
        )
        .join(monthly.withColumnRenamed("ahead", "step"), ["brand", "step"], "left")
        .fillna(0.0)
    )
    return forecast_inputs.select(
        "brand",
        add_months(start, "step").alias("month_start"),
        (col("level") * _seasonal_factor()).alias("forecast"),
        col("units").alias("actual"),
        "last_known",
    )


def _build_seasonal_history(history: DataFrame, levels: DataFrame) -> DataFrame:
    """Per brand and step, sum earlier full-year levels (``preceded``) and next-year units (``followed``)."""
    return (
        levels.filter(
            "years_back > 1 AND years_back * 12 <= known_months AND level > 0"
        )
        .selectExpr("brand", "years_back - 1 AS years_back", "step", "level")
        .join(history, ["brand", "years_back", "step"], "left")
        .groupBy("brand", "step")
        .agg(
            greatest(total("units"), lit(0.0)).alias("followed"),
            F.sum("level").alias("preceded"),
        )
    )


def _seasonal_factor() -> Column:
    """Return a brand's ``followed / preceded`` ratio, shrunk towards the pooled ratio of all brands."""
    step_window = Window.partitionBy("step")
    pooled_ratio = coalesce(
        safe_ratio(
            F.sum("followed").over(step_window), F.sum("preceded").over(step_window)
        ),
        lit(1.0),
    )
    prior_weight = col("level") * _POOLED_YEARS
    return coalesce(
        safe_ratio(
            col("followed") + prior_weight * pooled_ratio,
            col("preceded") + prior_weight,
        ),
        lit(0.0),
    )


def compute_forecast_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the total absolute error of the forecast and of a naive baseline repeating the last known month."""
    errors = forecast.agg(
        total("abs(forecast - actual)").alias("model_error"),
        total("abs(last_known - actual)").alias("baseline_error"),
    )
    return errors.first().asDict()


def fit_price_elasticity(invoice_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each brand's elasticity by regressing log quantity on log price with item fixed effects.

    Price outliers are excluded because they are data entry errors rather than real offers.
    """
    priced_lines = filter_priced_lines(invoice_lines)
    valid_lines = classify_prices(
        priced_lines.filter("quantity > 0"), compute_median_prices(priced_lines)
    ).filter("direction IS NULL")
    # Spark computes moments around a running mean, avoiding catastrophic cancellation when prices differ by a cent.
    item_stats = valid_lines.groupBy("item_code").agg(
        expr("count(1) AS lines"),
        expr(
            "if(min(price) < max(price), count(1) * covar_pop(ln(price), ln(quantity)), NULL) AS covariation"
        ),
        expr(
            "if(min(price) < max(price), count(1) * var_pop(ln(price)), NULL) AS variation"
        ),
    )
    return (
        item_stats.join(products, "item_code")
        .groupBy("brand")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("item_count"),
            safe_ratio(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
