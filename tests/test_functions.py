"""Edge case tests for column expressions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from shelftrace.functions.dates import (
    timestamp_at_utc_hour,
    parse_dotted_date,
    utc_date,
    week_start,
)
from shelftrace.functions.numbers import (
    parse_number,
    parse_stock_quantity,
    parse_whole_number,
    percent,
)
from shelftrace.functions.text import normal_form, split_fields
from shelftrace.runtime import create_small_df
from tests.support.tables import timestamp_at, date_at


def assert_expression_results(spark, expr_fn, cases, data_type="string"):
    df = create_small_df(spark, [(value,) for value in cases], f"value {data_type}")
    outputs = df.select(expr_fn(F.col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, outputs)) == cases


def test_number_parsing(spark):
    invalid = [
        "",
        "abc",
        "5-",
        "+5",
        "1 200",
        "1,200",
        "1e3",
        ".5",
        "5.",
        "1.2345",
        "1" * 16,
        "5\n",
        "\t5",
        "٥",
        None,
    ]
    valid = {
        " 007 ": 7,
        "-0.5": Decimal("-0.5"),
        "9" * 15 + ".999": Decimal("9" * 15 + ".999"),
    }
    assert_expression_results(spark, parse_number, valid | dict.fromkeys(invalid))
    assert_expression_results(
        spark, parse_whole_number, {"5.0": 5, "2.999": 2, "-2.999": -2}
    )
    assert_expression_results(
        spark,
        parse_stock_quantity,
        {"1,200": 1200, "1,2,3.5": Decimal("123.5"), ",": None},
    )


def test_percent_rounds_half_up(spark):
    cases = {
        Decimal(1): Decimal("6.3"),
        Decimal("0.999"): Decimal("6.2"),
        Decimal(16): 100,
        Decimal("0.001"): 0,
    }
    assert_expression_results(
        spark, lambda numerator: percent(numerator, F.lit(16)), cases, "decimal(18,3)"
    )


def test_dotted_date_parsing(spark):
    invalid = [
        "29.02.2025",
        "00.00.0000",
        "01.01.0000",
        "1.3.2025",
        "2025-03-01",
        "01.03.2025 ",
        None,
    ]
    assert_expression_results(
        spark,
        parse_dotted_date,
        {"29.02.2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_date_functions_use_utc(spark):
    assert_expression_results(
        spark,
        week_start,
        {date_at(0): date_at(0), date_at(6): date_at(0), date_at(7): date_at(7)},
        "date",
    )
    assert_expression_results(
        spark,
        lambda value: timestamp_at_utc_hour(value, 30),
        {date_at(0): timestamp_at(1, 6)},
        "date",
    )
    assert_expression_results(
        spark,
        utc_date,
        {timestamp_at(0): date_at(0), timestamp_at(0, 23.9): date_at(0)},
        "timestamp",
    )


def test_split_fields_handles_quotes(spark):
    cases = {
        'a\t "b\tc"\t\t"d""e"': ["a", "b\tc", "", 'd"e'],
        '12" atlas\t"x"y"\tz\\': ['12" atlas', 'xy"', "z\\"],
        '""\t"never closed\tend': ["", "never closed\tend"],
        '"' + '""x' * 20_000: ['"x' * 20_000],
    }
    assert_expression_results(
        spark, lambda line: split_fields(line, F.lit(True)), cases
    )
    assert_expression_results(
        spark,
        lambda line: split_fields(line, F.lit(False)),
        {'"a\tb"\t': ['"a', 'b"', ""]},
    )


def test_normal_form(spark):
    cases = {
        " 00-12x.0": "12X",
        "1.0.0": "1.0",
        "000": "",
        "é10": "é10",
        "1. 0": "1",
        "1.0\n": "1.0\n",
    }
    assert_expression_results(spark, normal_form, cases)
