"""Factories for valid synthetic rows of each table. Tests override only the columns they exercise."""

from __future__ import annotations


def make_order(order_id: str = "SO1", month: int | None = 202401, **columns) -> dict:
    return {
        "order_id": order_id,
        "order_date_key": month,
        "order_date": "2024-01-10",
        "promised_date": "2024-01-18",
        "shipped_date": "2024-01-17",
        "product_key": 1,
        "channel_key": 1,
        "region_key": 1,
        "ordered_qty": 10,
        "shipped_qty": 10,
        "unit_price": 100,
        "gross_sales": 1000,
        "discount_amount": 0,
        "net_sales": 1000,
        "unit_cost": 60,
        "cogs": 600,
        "gross_profit": 400,
        "delivery_days": 7,
        "on_time_flag": 1,
        "full_fill_flag": 1,
        "order_status": "Completed",
        "payment_term_days": 0,
        **columns,
    }


def output(
    month: int = 202401,
    product: int = 1,
    good: int | None = 80,
    capacity: int = 100,
    **columns,
) -> dict:
    return {
        "month_key": month,
        "product_key": product,
        "planned_units": 80,
        "actual_good_units": good,
        "defect_units": 0,
        "capacity_allocated_units": capacity,
        "downtime_hours": 0,
        "overtime_hours": 0,
        "capacity_utilization": "0.8",
        **columns,
    }


def make_inventory_snapshot(month: int = 202401, product: int = 1, **columns) -> dict:
    return {
        "month_key": month,
        "product_key": product,
        "beginning_inventory_qty": 0,
        "production_receipts_qty": 80,
        "demand_qty": 10,
        "shipped_qty": 10,
        "ending_inventory_qty": 70,
        "stockout_qty": 0,
        "inventory_value": 4200,
        "warehouse_capacity_qty": 200,
        "days_of_supply": 210,
        "inventory_status": "High",
        **columns,
    }


def entry(
    cashflow_id: str = "CF1", month: int = 202401, signed: int | float = 1000, **columns
) -> dict:
    return {
        "cashflow_id": cashflow_id,
        "date_key": month,
        "transaction_date": f"{month // 100}-{month % 100:02d}-18",
        "quarter_seq": (month % 100 + 2) // 3,
        "flow_direction": "Inflow" if signed > 0 else "Outflow",
        "flow_category": "sales_receipts" if signed > 0 else "components",
        "flow_category_cn": "客户货款到账" if signed > 0 else "元器件货款",
        "amount": abs(signed),
        "signed_amount": signed,
        "control_source": "bank_feed",
        **columns,
    }


def make_control_totals(*totals: tuple) -> list[tuple]:
    """Build control total rows for one book from (quarter, kind, member, amount) tuples."""
    return [(control_id, 1, *total) for control_id, total in enumerate(totals)]


def make_order_message(
    order_id: str = "SO1", revision: int = 1, day: str = "2024-01-10", **columns
) -> dict:
    return {
        "order_id": order_id,
        "revision": revision,
        "received_at": f"{day} 0{revision}:00:00",
        "order_date": day,
        "promise_days": 8,
        "product_key": 1,
        "channel_key": 1,
        "region_key": 1,
        "ordered_qty": 10,
        "net_sales": 1000,
        "unit_cost": 60,
        **columns,
    }


def make_plan_row(
    month: int = 202401, product: int = 1, plant: int = 1, **columns
) -> dict:
    return {
        "month_key": month,
        "product_key": product,
        "plant_key": plant,
        "forecast_qty": 50,
        "on_hand_qty": 0,
        "planned_units": 80,
        "capacity_units": 100,
        "defect_rate": 0,
        "downtime_hours": 0,
        "space_weight": 1,
        **columns,
    }


VALID_FACTS = {
    "fact_sales_order": [make_order("SO1"), make_order("SO2", product_key=3)],
    "fact_production": [output(), output(product=3)],
    "fact_inventory": [make_inventory_snapshot(), make_inventory_snapshot(product=3)],
    "fact_cashflow": [entry("CF1", signed=2000), entry("CF2", 202404, -500)],
    "control_totals": make_control_totals(
        (1, "sales", "L", 1000),
        (1, "sales", "H", 1000),
        (1, "cash", "sales_receipts", 2000),
        (2, "cash", "components", -500),
        *[
            (1, "rows", fact, 2)
            for fact in ("fact_sales_order", "fact_production", "fact_inventory")
        ],
        *[(quarter, "rows", "fact_cashflow", 1) for quarter in (1, 2)],
        *[
            (quarter, "opening", None, cash)
            for quarter, cash in enumerate([0, 2000, 1500, 1500], start=1)
        ],
        *[
            (quarter, "closing", None, cash)
            for quarter, cash in enumerate([2000, 1500, 1500, 1500], start=1)
        ],
    ),
}
