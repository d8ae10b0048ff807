from datetime import date

import pytest
from pyspark.sql import functions as F

from hemline.functions import money, parsing
from hemline.runtime import create_local_dataframe


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_dataframe(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )
    return dict(df.select("value", expression).collect())


def test_parse_date_uses_month_day_year_with_century_pivot(spark):
    valid = {
        "04-30-22": date(2022, 4, 30),
        "4-5-22": date(2022, 4, 5),
        "01-01-68": date(2068, 1, 1),
        "01-01-69": date(1969, 1, 1),
        "2-29-00": date(2000, 2, 29),
    }
    invalid = [
        "02-30-22",
        "2-29-23",
        "13-01-22",
        "00-00-00",
        "04-30-2022",
        "4-5-3",
        "Jun-21",
        "4/5/22",
        "",
        None,
    ]
    padded_or_non_ascii = [" 04-30-22", "04-30-22 ", "04-30-22\n", "٤-٥-٢٢"]
    expected = {**valid, **dict.fromkeys(invalid + padded_or_non_ascii)}
    assert evaluate(spark, parsing.parse_date("value"), expected) == expected


def test_number_parsing_accepts_only_decimal_and_scientific_notation(spark):
    valid = {
        " 5 ": 5.0,
        "1e3": 1000.0,
        "+2": 2.0,
        ".5": 0.5,
        "3.": 3.0,
        "007": 7.0,
        "-2.5E+3": -2500.0,
    }
    invalid = [
        "1,000",
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x1p3",
        "abc",
        ".",
        "-",
        "1e",
        "1 2",
        "1\n",
        "",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert (
        evaluate(
            spark,
            F.when(parsing.is_number("value"), parsing.parse_number("value")),
            expected,
        )
        == expected
    )


def test_parses_flags_and_null_tokens(spark):
    flags = {"TRUE": True, "false": False, "yes": None, "1": None, " true": None}
    assert evaluate(spark, parsing.parse_flag("value"), flags) == flags
    strings = {
        **dict.fromkeys(["", *parsing.NULL_TOKENS]),
        " NA": " NA",
        "Null": "Null",
        "none": "none",
    }
    assert evaluate(spark, parsing.without_null_tokens("value"), strings) == strings


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_and_mean_are_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(0, 1000, numPartitions=partitions).select(
        F.lit(0.1).alias("amount")
    )
    assert tuple(
        amounts_df.agg(money.exact_sum("amount"), money.exact_mean("amount")).first()
    ) == (100.0, 0.1)


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([0.001] * 4, 0.004),
        ([1e307, 1e307], 2e307),
        ([None, -2.5], -2.5),
        ([None], None),
    ],
)
def test_sums_handle_extreme_magnitudes_and_skip_nulls(spark, values, total):
    amounts_df = create_local_dataframe(
        spark, [{"amount": value} for value in values], "amount double"
    )
    sums = amounts_df.agg(
        money.exact_sum("amount"), money.exact_total("amount")
    ).first()
    assert tuple(sums) == pytest.approx((total, total or 0.0))


def test_formats_currency_and_counts(spark):
    value = F.col("value")
    rounded_amounts = {
        1234567.49: "₹1,234,567",
        2.5: "₹2",
        3.5: "₹4",
        3.499: "₹4",
        -1e3: "₹-1,000",
        -0.2: "₹0",
        None: None,
    }
    assert (
        evaluate(spark, money.format_whole_currency(value), rounded_amounts, "double")
        == rounded_amounts
    )
    counts = {1999.9: "1,999", -1.5: "-1", -0.5: "0", None: None}
    assert evaluate(spark, money.format_count(value), counts, "double") == counts
    amounts = {1234.5: "₹1234.50", -3.0: "₹-3.00", None: None}
    assert evaluate(spark, money.format_currency(value), amounts, "double") == amounts
