import random
from decimal import Decimal
from starledger.plans.top_down import (
    allocate_evenly,
    disaggregate_controls,
    implied_units,
)
from tests.rows import make_control_totals, entry, make_order, make_inventory_snapshot
from tests.support import keyed, values


def test_rounding_remainder_is_allocated_to_last_product(spark, make_star):
    star = make_star(
        fact_cashflow=[entry(signed=-2.50, flow_category="depot_rent")],
        fact_inventory=[
            make_inventory_snapshot(product=key) for key in (1, 2, 2, 3, 4)
        ],
    )
    amounts = keyed(allocate_evenly(spark, star), "product_key", "allocated_amount")
    assert amounts == {
        1: Decimal("0.62"),
        2: Decimal("0.62"),
        3: Decimal("0.62"),
        4: Decimal("0.64"),
    }


def test_month_without_orders_keeps_its_share_of_control_total(spark, make_star):
    star = make_star(
        control_totals=make_control_totals(
            (1, "sales", "L", 95), (1, "sales", None, 5), (9, "sales", "L", 5)
        ),
        fact_sales_order=[
            make_order("A", ordered_qty=3),
            make_order("B", ordered_qty=1),
            make_order("NO_CONTROL", product_key=3),
        ],
    )
    assert values(
        disaggregate_controls(spark, star),
        "month_key",
        "order_id",
        "month_amount",
        "allocated_amount",
    ) == [
        (202401, "A", 28, 21),
        (202401, "B", 28, 7),
        (202402, None, 31, 31),
        (202403, None, 36, 36),
    ]


def test_implied_units_round_half_up_and_are_at_least_one(spark, make_star):
    star = make_star(
        control_totals=make_control_totals(
            (1, "sales", "L", 235), (1, "sales", "H", -5), (2, "sales", "L", 100)
        ),
        fact_sales_order=[make_order(), make_order("SO2", product_key=3)],
    )
    assert keyed(
        implied_units(spark, star), "revenue", "blended_price", "implied_units"
    ) == {
        235: (94, 3),
        -5: (376, 1),
        100: (None, None),
    }
