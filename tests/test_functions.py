"""Test column expressions on inputs where a plain cast or double arithmetic gives incorrect results."""

import itertools
import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sidewatch.functions import dates, gamma, text
from sidewatch.functions.statistics import ContingencyTable, product_at_least
from tests.builders import create_df, collect_as_dict, collect_sorted_rows

MARCH_4 = date(2024, 3, 4)


def apply(spark, column_fn, values, data_type="string"):
    input_df = create_df(spark, [(value,) for value in values], f"x {data_type}")
    return collect_as_dict(input_df.withColumn("y", column_fn(F.col("x"))), "x", "y")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_and_strict_date_parsing(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    strict_cases = {
        "2024-03-04": MARCH_4,
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    lenient_cases = {
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
    } | dict.fromkeys(
        [
            "2024-3-4",
            " 2024-03-04",
            "2024-03-04\n",
            "2024-03-04 x",
            "2024-03-04T23:30:00-11:00",
        ],
        MARCH_4,
    )
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "2024-02-30",
            "04/03/2024",
            "20240304",
            "2024-03 x",
            "0000-01-01",
            "12345-01-01",
        ]
    )
    cases = strict_cases | lenient_cases | invalid_cases
    assert apply(spark, dates.lenient_date, cases) == cases
    assert apply(spark, dates.strict_date, cases) == cases | dict.fromkeys(
        lenient_cases
    )


def test_month_formatting_handles_date_skipped_by_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    months = {date(1994, 12, 31): "1994-12", date(987, 1, 1): "0987-01"}
    assert apply(spark, dates.month_text, months, "date") == months
    months_from_index = apply(
        spark,
        lambda day: dates.format_month_index(dates.month_index(day)),
        months,
        "date",
    )
    assert months_from_index == months


def test_utc_day_and_hour_handle_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc)
    assert apply(spark, dates.utc_day, [timestamp], "timestamp") == {
        timestamp: timestamp.date()
    }
    hour = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    assert apply(spark, dates.utc_hour, [timestamp], "timestamp") == {timestamp: hour}


def test_strict_number_parsing(spark):
    integers = {"+07": 7, "-2147483648": -(2**31)}
    integers |= dict.fromkeys(["2147483648", " 6", "6\n", "7.0", "1e3", "٣", ""])
    assert (
        apply(spark, lambda x: text.parse_strict_integer(x, "int"), integers)
        == integers
    )
    doubles = {"1.5e+2": 150.0, ".5": 0.5, "5.": 5.0, "-0": 0.0}
    doubles |= dict.fromkeys(["nan", "inf", "1e999", "1d", "0x1F", "1_0", ".", ""])
    assert apply(spark, text.strict_double, doubles) == doubles


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_positions(spark):
    df = create_df(
        spark, [(None, "a"), ("a", None), ("", "a"), ("a", "")], "x string, y string"
    )
    assert df.select(text.fingerprint("x", "y")).distinct().count() == 4


def test_gamma_functions(spark):
    points = [0.001, 0.5, 1.0, 7.25, 1000.0, 1e9]
    expected_log_gamma = {x: math.lgamma(x) for x in points}
    assert apply(spark, gamma.log_gamma, points, "double") == pytest.approx(
        expected_log_gamma, 1e-12, 1e-11
    )
    euler_gamma = 0.5772156649015329
    expected_digamma = {
        0.5: -euler_gamma - 2 * math.log(2),
        1.0: -euler_gamma,
        4.0: 11 / 6 - euler_gamma,
    }
    assert apply(spark, gamma.digamma, expected_digamma, "double") == pytest.approx(
        expected_digamma, abs=1e-11
    )


def test_product_comparison_is_exact_beyond_double_precision(spark):
    large = 2**60
    comparisons_df = spark.range(1).select(
        product_at_least([large - 1, large + 1], [large, large]).alias("just_below"),
        product_at_least([large, large], [large // 2, large * 2]).alias("equal"),
        product_at_least([large, large, large], [large, large, 5]).alias(
            "beyond_decimals"
        ),
    )
    assert collect_sorted_rows(comparisons_df) == [(False, True, True)]


def test_product_comparison_is_exact_beyond_decimal_precision(spark):
    rng = random.Random(3)
    base_values = [
        rng.randrange(2, 10**digits - 1) for digits in range(1, 39) for _ in range(5)
    ]
    rows = [
        (Decimal(x), Decimal(x + offset), Decimal(x - 1), 2**63 - 1)
        for x in base_values
        for offset in range(3)
    ]
    x, y, z, n = map(F.col, "xyzn")
    df = create_df(spark, rows, "x decimal(38), y decimal(38), z decimal(38), n long")
    comparisons_df = df.select(
        "*", product_at_least([y, z, n, x], [x, x, x, n, 1]).alias("at_least")
    )
    assert all(
        row[4] == (int(row[1]) * int(row[2]) >= int(row[0]) ** 2)
        for row in collect_sorted_rows(comparisons_df)
    )


def test_is_signal_matches_exact_rational_arithmetic(spark):
    def is_signal(a, b, c, d):
        n = a + b + c + d
        marginal_product = (a + b) * (c + d) * (a + c) * (b + d)
        if a < 3 or not c or not marginal_product:
            return False
        chi_square = (
            n
            * max(0, abs(a * d - b * c) - Fraction(n, 2)) ** 2
            / Fraction(marginal_product)
        )
        return Fraction(a, a + b) / Fraction(c, c + d) >= 2 and chi_square >= 4

    tables = [*itertools.product([0, 1, 2, 3, 6, 10, 20, 30, 90], repeat=4)]
    tables += [(10**10, 10**11, 10**10, 10**12), (3, 10**11, 10**11, 10**12)]
    signal_col = ContingencyTable(*map(F.col, "abcd")).is_signal()
    result_df = create_df(spark, tables, "a long, b long, c long, d long").withColumn(
        "signal", signal_col
    )
    assert set(collect_sorted_rows(result_df)) == {
        (*table, is_signal(*table)) for table in tables
    }
