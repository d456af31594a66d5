"""Test safety stock, purchase deferral and plan attainment against reference implementations and hand-computed values."""

import random
from datetime import date
from itertools import count

import pytest

from starledger.plans.deferral import purchase_deferral_scenarios
from starledger.plans.safety_stock import safety_stock_sizing
from starledger.reports.production import production_plan_attainment
from tests.rows import entry, output, make_inventory_snapshot
from tests.support import keyed, values


def find_min_buffer_size(months: dict[int, tuple[int, int]]) -> tuple[int, int | None]:
    """Brute-force the minimum safety stock and its critical month from monthly (demand, capacity) pairs."""
    for safety_stock in count():
        stock, ending_stock = safety_stock, {}
        for month, (demand, capacity) in months.items():
            stock = ending_stock[month] = (
                stock + min(capacity, demand + safety_stock - stock) - demand
            )
        if min(ending_stock.values()) >= 0:
            return safety_stock, (
                min(month for month in ending_stock if ending_stock[month] == 0)
                if safety_stock
                else None
            )


def test_safety_stock_is_minimum_that_avoids_stockouts(spark, make_star):
    rng = random.Random(1)
    histories = {
        product: {
            month: (rng.randint(0, 9), rng.randint(product % 10, 9))
            for month in range(202401, 202413, 2)
        }
        for product in range(60)
    }
    rows = [
        (month, product, *pair)
        for product, months in histories.items()
        for month, pair in months.items()
    ]
    star = make_star(
        dim_product=[{"product_key": product} for product in histories],
        fact_inventory=[
            make_inventory_snapshot(month, product, demand_qty=demand)
            for month, product, demand, _ in rows
        ],
        fact_production=[
            output(month, product, capacity=capacity)
            for month, product, _, capacity in rows
        ],
    )
    actual = keyed(
        safety_stock_sizing(spark, star),
        "product_key",
        "safety_stock",
        "critical_month_key",
    )
    assert actual == {
        product: find_min_buffer_size(months) for product, months in histories.items()
    }


def test_safety_stock_ignores_invalid_months(spark, make_star):
    months = {
        202401: (130, 100),
        202402: (None, 999),
        202403: (5, -1),
        202404: (120, 100),
        202501: (999, 0),
    }
    inventory_rows = [
        make_inventory_snapshot(month, demand_qty=demand)
        for month, (demand, _) in months.items()
    ]
    production_rows = [
        output(month, capacity=capacity) for month, (_, capacity) in months.items()
    ]
    star = make_star(
        fact_inventory=[
            *inventory_rows,
            *inventory_rows,
            make_inventory_snapshot(product=2, demand_qty=0),
            make_inventory_snapshot(product=3),
            make_inventory_snapshot(product=9),
        ],
        fact_production=[*production_rows, output(product=2), output(product=9)],
    )
    assert values(safety_stock_sizing(spark, star)) == [
        (1, 2, 250, 50, 202404, 3000, 12),
        (2, 1, 0, 0, None, 0, None),
    ]


def test_purchase_deferral_raises_minimum_balance_and_preserves_final_balance(
    spark, make_star
):
    cashflow_rows = [
        *[entry("OPENING", signed=500, transaction_date="2023-01-01")] * 2,
        entry("PARTS", signed=-400, transaction_date="2024-03-25"),
        entry("WAGES", signed=-50, transaction_date="2024-03-30", flow_category=None),
        entry(
            "RETURNED",
            signed=300,
            transaction_date="2024-04-03",
            flow_category="components",
        ),
        entry("UNDATED", signed=-999, transaction_date=None),
    ]
    scenarios_df = purchase_deferral_scenarios(
        spark,
        make_star(fact_cashflow=cashflow_rows),
        delays=[0, 10, 10],
        cash_floor=350,
    )
    assert values(scenarios_df.where("quarter_seq <= 2")) == [
        (0, 1, 50, 0, 50, date(2024, 3, 30), 7, 300),
        (0, 2, 350, 0, 50, date(2024, 4, 1), 2, 300),
        (10, 1, 450, 400, 450, date(2024, 3, 30), 0, 0),
        (10, 2, 350, 0, 350, date(2024, 4, 4), 0, 0),
    ]
    no_cashflow_df = purchase_deferral_scenarios(
        spark, make_star(), delays=[5], cash_floor=1
    )
    assert values(no_cashflow_df, "days_below_floor", "funding_gap") == [
        (91, 1),
        (91, 1),
        (92, 1),
        (92, 1),
    ]


def test_spare_capacity_does_not_offset_shortfall_in_another_month(spark, make_star):
    constrained_row = output(
        good=90,
        planned_units=130,
        defect_units=10,
        downtime_hours=-3,
        overtime_hours="2.5",
    )
    production_rows = [
        constrained_row,
        constrained_row,
        output(202402, good=60, planned_units=50, downtime_hours=None),
        output(202403, good=None),
    ]
    production_rows += [
        output(product=2, good=0, planned_units=0),
        output(product=9),
        output(202501),
    ]
    assert values(
        production_plan_attainment(spark, make_star(fact_production=production_rows))
    ) == [
        (1, 1, 180, 150, 10, 30, -10, 1, pytest.approx(150 / 180), 0.0625, 0, 2.5),
        (1, 2, 0, 0, 0, 0, 0, 0, None, None, 0, 0),
    ]
