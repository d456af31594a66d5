import datetime
from decimal import Decimal

from starledger import Star
from starledger.facts.inventory import build_inventory_fact
from starledger.facts.production import build_production_fact
from starledger.facts.sales import build_sales_fact
from starledger.model import INVENTORY, ORDERS
from tests.rows import entry, make_order_message, make_plan_row
from tests.support import keyed, values


def test_sales_fact_writes_all_columns_and_rejection_reasons(
    spark, make_star, tmp_path
):
    order_messages = [
        make_order_message(
            "FULL",
            channel_key=3,
            ordered_qty=3,
            net_sales=100,
            shipped_qty=3,
            shipped_date="2024-01-18",
        ),
        make_order_message(
            "SHORT",
            day="2024-02-01",
            shipped_qty=4,
            shipped_date="2024-02-02",
            unit_cost=None,
        ),
        make_order_message("CANCELLED"),
        make_order_message("CANCELLED", 2, ordered_qty=0),
        make_order_message("STRAY", channel_key=None),
    ]
    orders_by_id = keyed(
        build_sales_fact(spark, make_star(order_intake=order_messages), tmp_path),
        "order_id",
    )
    fulfilled_order = orders_by_id.pop("FULL")
    partial_order = orders_by_id.pop("SHORT")
    assert not orders_by_id
    assert (
        fulfilled_order.unit_price,
        fulfilled_order.gross_sales,
        fulfilled_order.on_time_flag,
        fulfilled_order.payment_term_days,
    ) == (
        Decimal("33.33"),
        125,
        1,
        30,
    )
    assert (
        partial_order.on_time_flag,
        partial_order.order_status,
        partial_order.net_sales,
        partial_order.gross_profit,
    ) == (0, "Partial", 1000, None)

    output_star = Star(spark, tmp_path)
    assert sorted(output_star.as_stored(ORDERS.name).columns) == sorted(ORDERS.columns)
    assert (tmp_path / "fact_sales_order.parquet" / "order_date_key=202402").is_dir()
    assert keyed(output_star.as_stored("refused_orders"), "order_id", "reason") == {
        "CANCELLED": "quantity_not_positive",
        "STRAY": "not_in_dim_channel",
    }


def test_amounts_exceeding_schema_precision_are_stored_exactly(
    spark, make_star, tmp_path
):
    large_quantities = {"planned_units": 10**12, "capacity_units": 10**12}
    star = make_star(
        order_intake=[make_order_message(ordered_qty=10**12)],
        supply_plan=[make_plan_row(202412, 2, **large_quantities)],
    )
    assert values(build_sales_fact(spark, star, tmp_path), "cogs") == [60 * 10**12]
    build_inventory_fact(spark, star, tmp_path)
    output_star = Star(spark, tmp_path)
    assert values(output_star.as_stored(ORDERS.name), "net_sales", "cogs") == [
        (1000, 60 * 10**12)
    ]
    assert (
        max(values(output_star.as_stored(INVENTORY.name), "inventory_value"))
        == 120 * 10**12
    )


def test_production_yield_and_overtime(spark, make_star):
    plan_rows = [
        make_plan_row(product=1, planned_units=150, defect_rate="0.025"),
        make_plan_row(product=2, capacity_units=None),
        make_plan_row(product=3, defect_rate=2),
    ]
    fact_df = build_production_fact(spark, make_star(supply_plan=plan_rows))
    assert keyed(
        fact_df,
        "product_key",
        "actual_good_units",
        "defect_units",
        "capacity_utilization",
        "overtime_hours",
    ) == {
        1: (97, 3, 1, Decimal("28.8")),
        2: (0, 0, 0, 0),
        3: (0, 160, Decimal("0.8"), 0),
    }


def test_days_of_supply_and_inventory_status_across_full_calendar(
    spark, make_star, tmp_path
):
    receipts = {2: 78, 3: 353, 4: 336, 5: 404}
    demand = {3: 315, 4: 336, 5: 469, 6: 60}
    star = make_star(
        supply_plan=[
            make_plan_row(202400 + month, planned_units=units, capacity_units=500)
            for month, units in receipts.items()
        ],
        order_intake=[
            make_order_message(f"SO{month}", day=f"2024-0{month}-05", ordered_qty=units)
            for month, units in demand.items()
        ],
    )
    fact_df = build_inventory_fact(spark, star, tmp_path)
    assert fact_df.count() == 36
    product_months_df = fact_df.where("product_key = 1 AND month_key <= 202406")
    assert values(
        product_months_df,
        "month_key",
        "ending_inventory_qty",
        "days_of_supply",
        "inventory_status",
    ) == [
        (202401, 0, 0, "Healthy"),
        (202402, 78, 90, "High"),
        (202403, 116, 11, "Healthy"),
        (202404, 116, Decimal("10.4"), "Healthy"),
        (202405, 51, Decimal("3.3"), "Low"),
        (202406, 0, 0, "Stockout"),
    ]
    assert Star(spark, tmp_path).as_stored(INVENTORY.name).dropna().count() == 36
