import datetime
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct

from starledger.functions.labels import (
    cash_risk_band,
    map_code,
    pressure_band,
    stock_action,
    stock_status,
)
from starledger.functions.numbers import growth, ratio, rounded_quotient, rounded_ratio
from starledger.functions.periods import business_quarter, step_value
from starledger.operators.calendar import build_calendar, build_covering_calendar
from tests.by_hand import round_half_up
from tests.support import create_df, values


def evaluate_expression(spark, schema, rows, expression) -> list:
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_quotient_equals_exact_arithmetic(spark, places):
    rng = random.Random(places)
    cent_pairs = [
        (rng.randint(-(10**digits), 10**digits), rng.choice([-8, 200, 3200, 10**9 + 7]))
        for digits in range(1, 24)
        for _ in range(100)
    ]
    # Quotients just below the half-way point, which floating-point error or double rounding would round up.
    cent_pairs += [(5 * 10**17 - 1, 10 ** (18 + places)), (1234495, 10**7)]
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cent_pairs
    ]
    actual = evaluate_expression(
        spark,
        "n decimal(24,2), d decimal(24,2)",
        pairs,
        rounded_quotient("n", "d", places),
    )
    assert list(map(Fraction, actual)) == [
        round_half_up(Fraction(n) / Fraction(d), places) for n, d in pairs
    ]


def test_ratio_functions_handle_zero_denominators_and_nulls(spark):
    rows = [(1, 3), (1, 0), (None, 4), (1, None)]
    schema = "n bigint, d bigint"
    assert evaluate_expression(spark, schema, rows, ratio("n", "d")) == [
        1 / 3,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, schema, rows, rounded_ratio("n", "d")) == [
        Decimal("0.3333"),
        0,
        0,
        0,
    ]
    assert evaluate_expression(spark, schema, rows, growth("n", "d")) == [
        -2 / 3,
        None,
        -1,
        None,
    ]


def test_cash_risk_band_lower_bounds_are_inclusive(spark):
    balances = [("99999.99",), (100000,), ("299999.99",), (300000,)]
    bands = evaluate_expression(
        spark, "cash decimal(14,2)", balances, cash_risk_band("cash")
    )
    assert bands == ["Critical", "Watch", "Watch", "Stable"]


def test_pressure_band_returns_first_match(spark):
    cases = {
        (0, 0.95, 2.0): "No commercial demand",
        (5, 0.90, 15.0): "High pressure",
        (5, 0.10, 7.9): "High pressure",
        (5, 0.80, 15.0): "Watch",
        (5, 0.79, 15.0): "Normal",
        (None, None, None): "Normal",
    }
    band = pressure_band("demand", "load", "cover")
    assert evaluate_expression(
        spark, "demand int, load double, cover double", cases, band
    ) == list(cases.values())


def test_stock_status_and_action(spark):
    cases = {
        (0, 7.9, True, 0.5): ("Low", "Keep plan"),
        (0, 0.0, False, 0.5): ("Healthy", "Keep plan"),
        (0, 8.0, True, 0.9): ("Healthy", "Add capacity"),
        (0, 45.0, True, 0.5): ("Healthy", "Keep plan"),
        (0, 45.1, True, 0.5): ("High", "Reduce stock"),
        (1, 90.0, True, 0.9): ("Stockout", "Replenish"),
    }
    status = stock_status("unmet", "cover", col("asked"))
    status_and_action = struct(status, stock_action(status, "load"))
    assert evaluate_expression(
        spark,
        "unmet int, cover double, asked boolean, load double",
        cases,
        status_and_action,
    ) == list(cases.values())


def test_step_value_and_map_code_lookups(spark):
    rows = [(0,), (1,), (6,), (7,), (99,)]
    assert evaluate_expression(
        spark, "q int", rows, step_value("q", {7: 780, 1: 520})
    ) == [None, 520, 520, 780, 780]
    assert evaluate_expression(
        spark, "q int", rows, map_code("q", {1: "one", 7: "seven"})
    ) == [None, "one", None, "seven", None]


def test_business_quarters_are_numbered_from_start_month(spark):
    months = [(202401,), (202402,), (202404,), (202405,), (202501,)]
    assert evaluate_expression(
        spark, "month bigint", months, business_quarter("month", lit(202402))
    ) == [0, 1, 1, 2, 4]


def test_calendar_labels(spark):
    months = values(build_calendar(spark, datetime.date(2022, 1, 31), 42))
    assert len(months) == 42
    assert months[-1] == (
        202506,
        datetime.date(2025, 6, 1),
        2025,
        6,
        "2025-06",
        14,
        "Q14",
        "2025-Q2",
        3,
    )


def test_covering_calendar_fills_gaps_and_excludes_months_before_start(spark):
    days_df = create_df(
        spark,
        "day date",
        [("2023-01-05",), ("2023-12-31",), ("2024-02-01",), ("2024-02-29",), (None,)],
    )
    calendar_df = build_covering_calendar(
        days_df, "day", datetime.date(2023, 12, 1), "rows"
    )
    assert values(calendar_df, "date_key", "rows") == [
        (202312, 1),
        (202401, 0),
        (202402, 2),
    ]
    assert build_covering_calendar(
        days_df, "day", datetime.date(2024, 3, 1), "rows"
    ).isEmpty()
    assert build_covering_calendar(
        days_df.limit(0), "day", datetime.date(2024, 3, 1), "rows"
    ).isEmpty()
