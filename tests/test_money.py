"""Tests for parsing and repairing abbreviated money amounts. Malformed inputs are synthetic."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from squadledger.functions.money import MoneyFormat, parse_money, repair_euros
from squadledger.operators.clean import normalize_money
from tests.helpers import row_multiset, make_df

VALID_AMOUNTS = {
    "€95.5M": 95_500_000.0,
    "€565K": 565_000.0,
    "€0": 0.0,
    "5M": 5_000_000.0,
    "€-2K": -2_000.0,
    "€1e3": 1_000.0,
    "€5MM": 5_000_000.0,
    "€ 5K": 5_000.0,
    " €5 K": 5_000.0,
    "€€.5€K": 500.0,
    "7€": 7.0,
    "€8.2M": 8199999.999999999,
    "€8200K": 8_200_000.0,
}
INVALID_AMOUNTS = [
    "",
    "€",
    "M",
    "n/a",
    "€1,200",
    "$5",
    "€1B",
    "€1.5m",
    "€1KM",
    "€1.5M ",
    "5K€",
    "1_000",
]


def parse_amounts(spark, raw_amounts, parser=parse_money) -> dict:
    df = make_df(spark, "text string", [(text,) for text in raw_amounts])
    return dict(df.select("text", parser(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", [True, False])
def test_parsing_is_independent_of_ansi_mode(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    expected = VALID_AMOUNTS | dict.fromkeys([*INVALID_AMOUNTS, None])
    assert parse_amounts(spark, expected) == expected


def test_amount_is_cast_to_double_before_scaling(spark):
    rng = random.Random(3)
    numbers = [f"{rng.uniform(-500, 500):.{rng.randrange(7)}f}" for _ in range(300)]
    expected = {
        f"€{number}{suffix}": float(number) * factor
        for number in numbers
        for suffix, factor in (("M", 1_000_000), ("K", 1_000), ("", 1))
    }
    assert parse_amounts(spark, expected) == expected


def test_negative_zero_is_normalized(spark):
    assert math.copysign(1, parse_amounts(spark, ["€-0K"])["€-0K"]) == 1


def test_parses_custom_currency_with_multi_character_suffixes(spark):
    usd_format = MoneyFormat(symbols=("US$", ","), scales=(("bn", 10**9), ("n", 1)))
    expected = {"US$1.5bn": 1.5e9, "US$1,200": 1200.0, "€5": None}
    assert (
        parse_amounts(spark, expected, lambda col: parse_money(col, usd_format))
        == expected
    )


def test_strict_mode_reports_unparseable_value_and_accepts_null(spark):
    df = make_df(spark, "pay string", [("€1K",), (None,), ("n/a",)])
    valid_df = df.filter(~F.col("pay").eqNullSafe("n/a"))
    assert row_multiset(
        normalize_money(valid_df, ["pay"], on_error="raise"), "pay"
    ) == {1000.0: 1, None: 1}
    with pytest.raises(PySparkException, match="unreadable money: 'n/a'"):
        normalize_money(df, ["pay"], on_error="raise").collect()


def test_normalize_money_preserves_column_order_and_widens_numeric_columns(spark):
    df = make_df(
        spark, "`Pay p.a.` string, name string, value int", [("€2K", "Ana", 5)]
    )
    parsed_df = normalize_money(df, ["Pay p.a.", "value"])
    assert parsed_df.dtypes == [
        ("Pay p.a.", "double"),
        ("name", "string"),
        ("value", "double"),
    ]
    assert row_multiset(parsed_df) == {(2000.0, "Ana", 5.0): 1}


def test_repairs_only_unambiguous_formatting_errors(spark):
    repairable = {
        "â‚¬1.5M": 1.5e6,
        "€1.5M ": 1.5e6,
        "5K€": 5e3,
        "€105k": 105e3,
        "€1.5m ": 1.5e6,
        "€1.1B": 1.1e9,
        "€1,200": 1200.0,
        "€1,000,000": 1e6,
    }
    unrepairable = [
        "$5K",
        "€1KM",
        "n/a",
        "",
        "€1,5M",
        "€1,200K",
        "€0,500",
        "€12,34",
        None,
    ]
    expected = VALID_AMOUNTS | repairable | dict.fromkeys(unrepairable)
    assert (
        parse_amounts(spark, expected, lambda col: parse_money(repair_euros(col)))
        == expected
    )
