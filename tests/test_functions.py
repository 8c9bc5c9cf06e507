"""Tests for column expressions, using synthetic valid and malformed input."""

from __future__ import annotations

import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starmill.functions import amounts, dates, parsing, text
from tests.samples import create_df


def evaluate(spark, expression, values, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def test_parses_numbers(spark):
    valid = {
        "520,50": 520.5,
        " 510 ": 510,
        "1,234": 1.234,
        "-0.5": -0.5,
        "+.5": 0.5,
        "5.": 5,
        "007": 7,
        "5,1E2": 510,
    }
    invalid = [
        None,
        "",
        "-",
        ".",
        "1.234,56",
        "nan",
        "inf",
        "Infinity",
        "5d",
        "0x10",
        "1e999",
    ]
    invalid += ["5\n", "\t5", "5 1", "５"]
    assert evaluate(
        spark, parsing.parse_comma_number("value"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_number("value"), ["12,5"]) == {"12,5": None}


def test_parses_whole_numbers(spark):
    expected = {"1": 1, " 012 ": 12, "2.0": 2, "1e1": 10} | dict.fromkeys(
        ["0", "13", "1.5", "1e30", "marzo"]
    )
    assert (
        evaluate(spark, parsing.parse_whole_number("value", 1, 12), expected)
        == expected
    )


def test_parses_dates(spark):
    valid = [
        "2024-03-04",
        "2024-3-4",
        " 2024-03-04 ",
        "2024-03-04 8:5:0",
        "2024-03-04 23:59:59",
    ]
    valid += ["3/4/2024", "03/04/2024"]
    invalid = [
        None,
        "",
        "2024-03",
        "2023-02-29",
        "13/1/2024",
        "3/4/24",
        "0000-01-01",
        "12024-01-01",
        "2024-03-04\n",
    ]
    invalid += ["2024-03-04 24:00:00", "2024-03-04 8:60:00", "2024-03-04 8:05"]
    invalid += ["2024-03-04T08:05:00", "3/4/2024 8:05:00"]
    expected = dict.fromkeys(valid, date(2024, 3, 4)) | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_date("value"), expected) == expected


def test_parses_day_first_dates(spark):
    expected = {
        "3/4/2024": date(2024, 4, 3),
        "1/13/2024": None,
        "2024-3-4": date(2024, 3, 4),
    }
    assert (
        evaluate(spark, parsing.parse_date("value", day_first=True), expected)
        == expected
    )


def test_parses_excel_serial_dates(spark):
    expected_1900 = {
        "45355.99": date(2024, 3, 4),
        "1": date(1900, 1, 1),
        "59": date(1900, 2, 28),
        "61": date(1900, 3, 1),
    }
    expected_1900 |= {"2958465": date(9999, 12, 31)} | dict.fromkeys(
        ["60", "0", "-1", "2958466", "1e300", "x"]
    )
    expected_1904 = {
        "43893": date(2024, 3, 4),
        "0": date(1904, 1, 1),
        "-0.5": None,
        "2958465": None,
    }
    assert (
        evaluate(spark, parsing.parse_day_serial("value", "1900"), expected_1900)
        == expected_1900
    )
    assert (
        evaluate(spark, parsing.parse_day_serial("value", "1904"), expected_1904)
        == expected_1904
    )


def test_truncates_toward_zero_at_any_magnitude(spark):
    expected = {2.75: 2, -2.75: -2, -0.5: 0, 1e300: 1e300}
    assert (
        evaluate(spark, amounts.truncate_toward_zero(col("value")), expected, "double")
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_rounds_half_away_from_zero_and_raises_on_overflow(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    cast_expr = amounts.checked_cast("value", "decimal(10,2)")
    expected = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), None: None}
    assert evaluate(spark, cast_expr, expected, "double") == expected
    with pytest.raises(PySparkException, match="value does not fit"):
        evaluate(spark, cast_expr, [1e8], "double")


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1999, 12, 31), date(2024, 1, 1), date(2024, 2, 29)]
    assert evaluate(
        spark, dates.month_start(dates.month_index("value")), days, "date"
    ) == {day: day.replace(day=1) for day in days}


def test_wall_clock_micros_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30)
    micros = evaluate(
        spark, dates.wall_clock_micros("value"), [dst_gap_timestamp], "timestamp_ntz"
    )
    assert (
        micros[dst_gap_timestamp]
        == (dst_gap_timestamp - datetime(1970, 1, 1)).total_seconds() * 1e6
    )


def test_normalize_name_matches_nfd_reference_for_all_unicode(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(1, sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    expected = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", all_chars).lower())
    assert (
        evaluate(spark, text.normalize_name(col("value")), [all_chars])[all_chars]
        == expected
    )


def test_normalize_code_changes_only_ascii(spark):
    assert evaluate(spark, text.normalize_code(col("value")), [" a-1 ñ_"]) == {
        " a-1 ñ_": "A1ñ_"
    }
