from datetime import date

import pytest

from shelfspark.functions import barcodes, dates, money, sizes, text
from tests.support.rows import at, make_df


def evaluate_column_function(spark, function, inputs, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", function("value")).collect())


TEXT_CASES = {
    barcodes.canonical_code: {
        "04011": "4011",
        " 0070 ": "70",
        "000": "0",
        "1e3": "1e3",
        "012345678901234567890123": "12345678901234567890123",
        "07\n": "07\n",
        "０７": "０７",
        " PLU-7": " PLU-7",
        None: None,
    },
    barcodes.lookup_key: {
        "007": "7",
        "épi-1": "ÉPI-1",
        "00": "0",
        "\t": "\t",
        " ": None,
        "": None,
    },
    barcodes.product_key: {"007": "7", " 000": None, "": None},
    barcodes.display_code: {
        "4011": "0 00000 00401 1",
        "1234567890123": "12 34567 89012 3",
        "PLU-7": "PLU-7",
        "4011\n": "4011\n",
        "": "",
    },
    barcodes.order_code_key: {" k10 ": "K10", "N/A": None, "0": None, None: None},
    barcodes.check_digit: {
        "036000291452": 2,
        "0000036000291459": 2,
        "96385074": 4,
        "4011": None,
    },
    barcodes.code_kind: {
        " ": "blank",
        "4011\t": "text",
        "000": "placeholder",
        "00001234567": "short",
        "123456789012345": "too_long",
        " 036000291452 ": "valid",
        "036000291453": "invalid",
    },
    dates.parse_time: {
        "2024-03-10 02:30:00.000001": at("2024-03-10 02:30:00.000001"),
        "2024-02-29": at("2024-02-29"),
        "": None,
        None: None,
    },
    sizes.parse_size: {
        "6 x 0.5 L": (3000.0, "ml"),
        " 2KG ": (2000.0, "g"),
        "1lb": (453.6, "g"),
        "12 ct": (12.0, "ct"),
        "0x5 g": None,
        ".5 kg": None,
        "5 g\n": None,
        "1,2,g": None,
        None: None,
    },
    text.words: {
        "Crème, CRÈME 2x-large_½": ["crème", "2x", "large"],
        "--": [],
        None: [],
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_column_functions(spark, function):
    assert (
        evaluate_column_function(spark, function, TEXT_CASES[function])
        == TEXT_CASES[function]
    )


def test_percent_text(spark):
    cases = {
        0.256: "25.60%",
        0.00125: "0.13%",
        -0.00125: "-0.13%",
        -0.00001: "0.00%",
        1e38: "1" + "0" * 40 + ".00%",
        None: None,
    }
    assert evaluate_column_function(spark, money.percent_text, cases, "double") == cases


def test_margin_preserving_price_rounds_up_only_fractional_cents(spark):
    cases = {
        (0.1, 0.3, 0.7): 2.1,
        (1.0, 1.1, 1.1): 1.21,
        (3.0, 4.0, 3.01): 4.02,
        (0.0001, 1e9, 1e9): 1e22,
        (1.0, 2.0, 1e20): 2e20,
        (9e13, 3.0, 1.0): 0.01,
        (2e14, 3.0, 1.0): 0.01,
        (1e300, 0.0001, 0.0001): 0.01,
        (1e20, 3e20, 0.7): 2.1,
        (3e200, 4e200, 3.01): 4.02,
        (1e300, 1e300, 1e300): pytest.approx(1e300, rel=1e-15),
    }
    df = make_df(spark, "cost double, retail double, new_cost double", cases)
    prices_df = df.withColumn(
        "price", money.margin_preserving_price("cost", "retail", "new_cost")
    )
    assert {row[:3]: row.price for row in prices_df.collect()} == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("not_a_date", ["soon", "2024", "2023-02-29"])
def test_parse_time_raises_on_invalid_date(spark, configure, not_a_date, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match=f"Not a date: {not_a_date}"):
        evaluate_column_function(spark, dates.parse_time, [not_a_date])


def test_zero_mover_cutoff_for_leap_day_is_february_28(spark):
    cases = {date(2023, 2, 28): "Yes", date(2023, 3, 1): "No", None: "Yes"}
    flags = evaluate_column_function(
        spark,
        lambda last_sold: dates.zero_mover(last_sold, date(2024, 2, 29)),
        cases,
        "date",
    )
    assert flags == cases


def test_months_before_handles_year_boundaries_and_short_months():
    assert dates.months_before(date(2024, 1, 31), 2) == date(2023, 11, 30)
    assert dates.months_before(date(2024, 12, 15), 24) == date(2022, 12, 15)
