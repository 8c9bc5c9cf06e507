"""Parse monthly sales summaries from nested JSON into one typed, validated row per sale.

A file is an array of periods, ``[{"anio": 2024, "mes": 2, "ventas": [{"item": "A-1",
"cantidad": 3, "precio": 10.5}]}]``: year, month and sales, each with item, quantity and USD price.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
)

from starmill.functions.parsing import parse_number, parse_whole_number

# Leaf fields are strings because outlets quote some numbers and rejected rows must keep their raw values.
_SALE_SCHEMA = "struct<item: string, cantidad: string, precio: string>"
_PERIOD_SCHEMA = f"struct<anio: string, mes: string, ventas: array<{_SALE_SCHEMA}>>"
# from_json accepts a single object as an array and ignores trailing text. To detect both, each file is wrapped in
# an envelope that ends with a sentinel. The sentinel is random, so file content cannot spoof it or the envelope.
_SENTINEL = f"_{uuid.uuid4().hex}"
_OPENING = f'{{"{_SENTINEL}":['
_CLOSING = f',[{{"anio":"{_SENTINEL}"}}]]}}'
_ENVELOPE_SCHEMA = f"{_SENTINEL} array<array<{_PERIOD_SCHEMA}>>, damage string"
# Quote numeric item codes such as 12.50 or 1e3 before parsing, so the parser does not reformat them.
_ITEM_KEY_PATTERN = r'"(?:i|\\u0069)(?:t|\\u0074)(?:e|\\u0065)(?:m|\\u006[dD])"'
_NUMERIC_ITEM_PATTERN = rf"({_ITEM_KEY_PATTERN}\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_WELL_FORMED_PERIODS_EXPR = f"""
    CASE WHEN damage IS NULL AND get(get(contents, 1), 0).anio = '{_SENTINEL}' AND is_valid_utf8(json_text)
              AND forall(get(contents, 0), period -> period IS NOT NULL
                         AND (period.ventas IS NULL OR forall(period.ventas, sale -> sale IS NOT NULL)))
         THEN get(contents, 0) END
"""
_SALE_STATUS_EXPR = """
    CASE WHEN sale_pos IS NULL THEN NULL
         WHEN year IS NULL OR number_month IS NULL THEN 'bad_period'
         WHEN item_code IS NULL OR cantidad IS NULL OR precio IS NULL THEN 'missing_value'
         WHEN quantity IS NULL OR price IS NULL THEN 'bad_number'
         ELSE 'valid' END
"""


def parse_monthly_files(files: DataFrame) -> DataFrame:
    """Parse each file once into flattened rows that provide both its sales and its file-level status.

    Returns one row per sale, with raw values, typed values and a ``status``. A file or period without
    sales yields one row with a null ``sale_pos``. A malformed file has a null ``period_count`` and
    retains its ``json_text``.
    """
    envelope = concat(
        lit(_OPENING),
        regexp_replace("json_text", _NUMERIC_ITEM_PATTERN, '$1"$2"'),
        lit(_CLOSING),
    )
    envelope_fields = inline(
        array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    parsed_files = files.select("*", envelope_fields.alias("contents", "damage"))
    periods = parsed_files.selectExpr(
        "file_id", "file_name", "json_text", f"{_WELL_FORMED_PERIODS_EXPR} AS periods"
    ).selectExpr(
        "file_id",
        "file_name",
        "if(periods IS NULL, json_text, NULL) AS json_text",
        "array_size(periods) AS period_count",
        "posexplode_outer(periods) AS (period_pos, period)",
    )
    typed_periods = periods.selectExpr("* EXCEPT (period)", "period.*").withColumns(
        {
            "year": parse_whole_number("anio", 1000, 9999),
            "number_month": parse_whole_number("mes", 1, 12),
        }
    )
    sales = (
        typed_periods.selectExpr(
            "* EXCEPT (ventas)", "posexplode_outer(ventas) AS (sale_pos, sale)"
        )
        .selectExpr(
            "* EXCEPT (sale)", "sale.item AS item_code", "sale.cantidad", "sale.precio"
        )
        .withColumns(
            {"quantity": parse_number("cantidad"), "price": parse_number("precio")}
        )
    )
    return sales.withColumn("status", expr(_SALE_STATUS_EXPR))


def get_parsed_sales(parsed_df: DataFrame) -> DataFrame:
    """Return all sales from well-formed files, including invalid sales."""
    return parsed_df.filter("sale_pos IS NOT NULL").drop("json_text", "period_count")


def get_valid_sales(parsed_df: DataFrame) -> DataFrame:
    """Return the sales with a valid period, item code, quantity and price."""
    return get_parsed_sales(parsed_df).filter("status = 'valid'")


def get_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that do not parse as an array of periods, with their text."""
    return parsed_df.filter("period_count IS NULL").selectExpr(
        "file_id",
        "file_name",
        "make_valid_utf8(json_text) AS json_text",
        "'bad_file' AS reason",
    )


def summarize_file_status(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status (``ok``, ``empty`` or ``bad_file``) and counts of periods, sales and valid sales."""
    counts = parsed_df.groupBy("file_id", "file_name").agg(
        expr("max(period_count) AS periods"),
        expr("count(sale_pos) AS sale_count"),
        expr("count_if(status = 'valid') AS valid_count"),
    )
    return counts.selectExpr(
        "file_id",
        "file_name",
        "CASE WHEN periods IS NULL THEN 'bad_file' WHEN sale_count = 0 THEN 'empty' ELSE 'ok' END AS status",
        "CAST(coalesce(periods, 0) AS bigint) AS period_count",
        "sale_count",
        "valid_count",
    )
