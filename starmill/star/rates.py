"""Exchange rates (CRC per USD), which the warehouse stores in the time dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, date_sub, expr, isnull, lead, when

from starmill.functions.dates import calendar_columns
from starmill.functions.parsing import parse_comma_number, parse_date, parse_day_serial
from starmill.operators.integrity import normalize_headers, require_columns
from starmill.operators.ordering import last_per_key
from starmill.sources.workbooks import (
    RATE_HEADERS,
    RATE_SHEET_NAME,
    read_workbook_cells,
)

_REJECT_REASON_EXPR = "CASE WHEN date IS NULL THEN 'bad_date' WHEN tipo_cambio IS NULL THEN 'bad_rate' END"


def parse_sheet_quotes(sheet_df: DataFrame, day_first: bool = False) -> DataFrame:
    """Parse dates and rates from the head office rate sheet, setting ``reason`` on invalid rows."""
    raw_df = require_columns(
        normalize_headers(sheet_df), ("row_no", *RATE_HEADERS), "the rate sheet"
    ).selectExpr(
        "CAST(NULL AS bigint) AS book_id",
        "row_no",
        *[f"CAST({name} AS string) AS {name}" for name in RATE_HEADERS],
    )
    return _validate_quotes(raw_df, parse_date("fecha", day_first), _REJECT_REASON_EXPR)


def parse_workbook_quotes(
    workbooks_df: DataFrame, sheet_name: str = RATE_SHEET_NAME, day_first: bool = False
) -> DataFrame:
    """Parse and validate workbook rows, as in :func:`parse_sheet_quotes`.

    Each workbook also has one row with a null ``row_no``, whose ``reason`` is set if the whole file was rejected.
    """
    text_date = parse_date("fecha", day_first)
    serial_date = parse_day_serial("fecha", "serial_base_year")
    date_expr = when(isnull("serial_base_year"), text_date).otherwise(serial_date)
    return _validate_quotes(
        read_workbook_cells(workbooks_df, sheet_name),
        date_expr,
        f"if(row_no IS NULL, nullif(status, 'ok'), {_REJECT_REASON_EXPR})",
    )


def summarize_workbook_status(quotes_df: DataFrame) -> DataFrame:
    """Return each workbook's status and its counts of valid rows, bad dates and bad rates."""
    return quotes_df.groupBy("book_id", "status").agg(
        expr("count_if(row_no IS NOT NULL AND reason IS NULL) AS valid_rows"),
        expr("count_if(reason = 'bad_date') AS bad_dates"),
        expr("count_if(reason = 'bad_rate') AS bad_rates"),
    )


def get_rejected_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return invalid rows and rejected workbooks with their raw cell values."""
    return quotes_df.filter("reason IS NOT NULL").selectExpr(
        "book_id", "row_no", *RATE_HEADERS, "reason"
    )


def get_valid_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return rows with a valid date and rate. Dates are not deduplicated."""
    return quotes_df.filter("date IS NOT NULL AND tipo_cambio IS NOT NULL").selectExpr(
        "date", "book_id", "row_no", "tipo_cambio"
    )


def build_time_members(quotes_df: DataFrame) -> DataFrame:
    """Build one time dimension member per valid quote, without surrogate keys."""
    return get_valid_quotes(quotes_df).withColumns(calendar_columns("date"))


def get_daily_rates(time_df: DataFrame) -> DataFrame:
    """Return the latest quote per date. Later rows override earlier ones, and workbooks override the rate sheet."""
    return last_per_key(time_df, ["date"], ["book_id", "row_no"])


def get_monthly_rates(time_df: DataFrame) -> DataFrame:
    """Return one rate per month: the latest quote for the month's earliest quoted date."""
    with_sort_key_df = time_df.selectExpr("*", "-day AS earliness")
    return last_per_key(
        with_sort_key_df, ["year", "number_month"], ["earliness", "book_id", "row_no"]
    ).drop("earliness")


def build_rate_calendar(time_df: DataFrame) -> DataFrame:
    """Forward-fill rates for every day from the first to the last quoted date, including each rate's age in days."""
    # The unpartitioned window holds only one row per date, regardless of the number of quotes.
    last_day = coalesce(date_sub(lead("date").over(Window.orderBy("date")), 1), "date")
    intervals_df = get_daily_rates(time_df).select(
        col("date").alias("rate_date"), last_day.alias("last_day"), "tipo_cambio"
    )
    days_df = intervals_df.selectExpr(
        "explode(sequence(0, datediff(last_day, rate_date))) AS age_days", "*"
    )
    return days_df.selectExpr(
        "date_add(rate_date, age_days) AS date", "rate_date", "tipo_cambio", "age_days"
    )


def _validate_quotes(
    raw_df: DataFrame, date_expr: Column, reason_expr: str
) -> DataFrame:
    parsed_df = raw_df.withColumns(
        {"date": date_expr, "tipo_cambio": parse_comma_number("tipocambio_usd_crc")}
    )
    return parsed_df.withColumn("reason", expr(reason_expr))
