"""Strict parsers for numeric and date strings. Invalid values become null.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_NUMBER = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_SLASHED_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_TIME_OF_DAY = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_DASHED_DATE = rf"^((?!0000)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})(?: {_TIME_OF_DAY})?\z"

# Spreadsheet date serials: the nonexistent 29 February 1900, the offset between the 1900 and
# 1904 date systems, and the serial of 9999-12-31.
_PHANTOM_LEAP_DAY = 60
_EPOCH_OFFSET_DAYS = 1462
_MAX_DATE_SERIAL = 2_958_465


def parse_number(text: str) -> Column:
    """Parse a finite number in decimal notation, with optional sign, exponent and surrounding spaces."""
    return expr(_parse_number_sql(text))


def parse_comma_number(text: str) -> Column:
    """Parse like :func:`parse_number`, treating every comma as a decimal point: ``1,234`` is 1.234."""
    return parse_number(f"replace({text}, ',', '.')")


def parse_whole_number(text: str, min_value: int, max_value: int) -> Column:
    """Parse a whole number between ``min_value`` and ``max_value`` (inclusive) as an integer."""
    number_sql = _parse_number_sql(text)
    return expr(
        f"if({number_sql} BETWEEN {min_value} AND {max_value} AND {number_sql} % 1 = 0, try_cast({number_sql} AS int), NULL)"
    )


def parse_date(text: str, day_first: bool = False) -> Column:
    """A real date written ``2024-3-4``, ``2024-03-04 8:05:00`` or ``3/4/2024``.

    Dates with slashes start with the month unless ``day_first`` is set.
    """
    replacement = "$3-$2-$1" if day_first else "$3-$1-$2"
    normalized_sql = (
        f"regexp_replace(trim({text}), r'{_SLASHED_DATE}', '{replacement}')"
    )
    return expr(
        f"try_cast(regexp_extract({normalized_sql}, r'{_DASHED_DATE}', 1) AS date)"
    )


def parse_day_serial(text: str, base_year: str) -> Column:
    """Parse a spreadsheet date serial in the 1900 or 1904 date system, dropping the time of day."""
    serial_sql = f"floor(try_cast({text} AS double))"
    days_sql = f"""
        CASE WHEN ({_parse_number_sql(text)} BETWEEN 0 AND {_MAX_DATE_SERIAL + 1}) IS NOT TRUE THEN NULL
             WHEN {base_year} = 1904
                 THEN if({serial_sql} <= {_MAX_DATE_SERIAL - _EPOCH_OFFSET_DAYS}, {serial_sql} + {_EPOCH_OFFSET_DAYS}, NULL)
             WHEN {serial_sql} BETWEEN {_PHANTOM_LEAP_DAY + 1} AND {_MAX_DATE_SERIAL} THEN {serial_sql}
             WHEN {serial_sql} BETWEEN 1 AND {_PHANTOM_LEAP_DAY - 1} THEN {serial_sql} + 1 END
    """
    return expr(f"date_add(DATE '1899-12-30', int({days_sql}))")


def _parse_number_sql(text: str) -> str:
    """Build a regex-guarded cast to double. A plain cast would also accept ``nan``, ``inf`` and ``5d``."""
    cast_sql = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_DECIMAL_NUMBER}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
