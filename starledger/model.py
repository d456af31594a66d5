"""The data model: schemas, keys and relationships of all tables.

The star schema has four dimensions and four fact tables. Filters propagate in one direction only, from a
dimension to the fact tables that reference it. Five supporting tables are outside the star schema: accounting
control totals, order-entry messages, the supply plan, raw lines of landed CSV files and customer payments.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Labels for an unmatched foreign key, a rolled-up column, and the total over all periods.
UNMAPPED = "Unmapped"
ALL = "(all)"
TOTAL = "Total"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    `dimensions` maps each related dimension to its foreign key column, and `unique` is an alternate key.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    dimensions: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def month(self) -> str | None:
        """The name of the month key column (yyyymm), if the table has one."""
        return self.dimensions.get("dim_date")


CALENDAR = Table(
    "dim_date",
    key=("date_key",),
    unique=("month_start",),
    columns={
        "date_key": "bigint",
        "month_start": "date",
        "year_number": "int",
        "month_number": "int",
        "month_label": "string",
        "quarter_seq": "int",
        "business_quarter": "string",
        "year_quarter": "string",
        "month_in_quarter": "int",
    },
)

PRODUCTS = Table(
    "dim_product",
    key=("product_key",),
    unique=("sku",),
    columns={
        "product_key": "bigint",
        "sku": "string",
        "product_name": "string",
        "product_family": "string",
        "positioning": "string",
        "list_price": "decimal(12,2)",
        "standard_unit_cost": "decimal(12,2)",
        "launch_month_key": "bigint",
    },
)

CHANNELS = Table(
    "dim_channel",
    key=("channel_key",),
    columns={
        "channel_key": "bigint",
        "channel_name": "string",
        "channel_type": "string",
        "price_factor": "decimal(8,4)",
    },
)

REGIONS = Table(
    "dim_region",
    key=("region_key",),
    columns={"region_key": "bigint", "region_name": "string", "region_tier": "string"},
)

ORDERS = Table(
    "fact_sales_order",
    key=("order_id",),
    dimensions={
        "dim_date": "order_date_key",
        "dim_product": "product_key",
        "dim_channel": "channel_key",
        "dim_region": "region_key",
    },
    columns={
        "order_id": "string",
        "order_date_key": "bigint",
        "order_date": "date",
        "promised_date": "date",
        "shipped_date": "date",
        "product_key": "bigint",
        "channel_key": "bigint",
        "region_key": "bigint",
        "ordered_qty": "bigint",
        "shipped_qty": "bigint",
        "unit_price": "decimal(12,2)",
        "gross_sales": "decimal(14,2)",
        "discount_amount": "decimal(14,2)",
        "net_sales": "decimal(14,2)",
        "unit_cost": "decimal(12,2)",
        "cogs": "decimal(14,2)",
        "gross_profit": "decimal(14,2)",
        "delivery_days": "int",
        "on_time_flag": "int",
        "full_fill_flag": "int",
        "order_status": "string",
        "payment_term_days": "int",
    },
)

PRODUCTION = Table(
    "fact_production",
    key=("month_key", "product_key"),
    dimensions={"dim_date": "month_key", "dim_product": "product_key"},
    columns={
        "month_key": "bigint",
        "product_key": "bigint",
        "planned_units": "bigint",
        "actual_good_units": "bigint",
        "defect_units": "bigint",
        "capacity_allocated_units": "bigint",
        "downtime_hours": "decimal(10,1)",
        "overtime_hours": "decimal(10,1)",
        "capacity_utilization": "decimal(8,4)",
    },
)

INVENTORY = Table(
    "fact_inventory",
    key=("month_key", "product_key"),
    dimensions={"dim_date": "month_key", "dim_product": "product_key"},
    columns={
        "month_key": "bigint",
        "product_key": "bigint",
        "beginning_inventory_qty": "bigint",
        "production_receipts_qty": "bigint",
        "demand_qty": "bigint",
        "shipped_qty": "bigint",
        "ending_inventory_qty": "bigint",
        "stockout_qty": "bigint",
        "inventory_value": "decimal(14,2)",
        "warehouse_capacity_qty": "bigint",
        "days_of_supply": "decimal(10,1)",
        "inventory_status": "string",
    },
)

LEDGER = Table(
    "fact_cashflow",
    key=("cashflow_id",),
    dimensions={"dim_date": "date_key"},
    columns={
        "cashflow_id": "string",
        "date_key": "bigint",
        "transaction_date": "date",
        "quarter_seq": "int",
        "flow_direction": "string",
        "flow_category": "string",
        "flow_category_cn": "string",
        "amount": "decimal(14,2)",
        "signed_amount": "decimal(14,2)",
        "control_source": "string",
    },
)

CONTROLS = Table(
    "control_totals",
    key=("control_id",),
    columns={
        "control_id": "bigint",
        "book_id": "bigint",
        "quarter_seq": "int",
        "control_kind": "string",
        "member_code": "string",
        "amount": "decimal(14,2)",
    },
)

INTAKE = Table(
    "order_intake",
    key=("order_id", "revision"),
    columns={
        "order_id": "string",
        "revision": "int",
        "received_at": "timestamp_ntz",
        "order_date": "date",
        "promise_days": "int",
        "product_key": "bigint",
        "channel_key": "bigint",
        "region_key": "bigint",
        "ordered_qty": "bigint",
        "net_sales": "decimal(14,2)",
        "unit_cost": "decimal(12,2)",
        "shipped_qty": "bigint",
        "shipped_date": "date",
        "order_note": "string",
    },
)

SUPPLY_PLAN = Table(
    "supply_plan",
    key=("month_key", "product_key"),
    dimensions={"dim_date": "month_key", "dim_product": "product_key"},
    columns={
        "month_key": "bigint",
        "product_key": "bigint",
        "plant_key": "bigint",
        "forecast_qty": "bigint",
        "on_hand_qty": "bigint",
        "planned_units": "bigint",
        "capacity_units": "bigint",
        "defect_rate": "decimal(8,4)",
        "downtime_hours": "decimal(10,1)",
        "space_weight": "int",
    },
)

LANDING = Table(
    "landing_lines",
    key=("file_name", "line_no"),
    columns={
        "file_name": "string",
        "line_no": "bigint",
        "target_table": "string",
        "line_text": "string",
    },
)

PAYMENTS = Table(
    "customer_payments",
    key=("payment_id",),
    columns={
        "payment_id": "bigint",
        "order_id": "string",
        "paid_date": "date",
        "amount": "decimal(14,2)",
    },
)

DIMENSIONS = (CALENDAR, PRODUCTS, CHANNELS, REGIONS)
FACTS = (ORDERS, PRODUCTION, INVENTORY, LEDGER)
STAR_TABLES = DIMENSIONS + FACTS
TABLES = {
    table.name: table
    for table in (*STAR_TABLES, CONTROLS, INTAKE, SUPPLY_PLAN, LANDING, PAYMENTS)
}

# Maximum length, in code points, of each string column in the star schema.
MAX_TEXT_LENGTHS = {
    "month_label": 7,
    "business_quarter": 3,
    "year_quarter": 7,
    "sku": 10,
    "product_name": 50,
    "product_family": 1,
    "positioning": 50,
    "channel_name": 30,
    "channel_type": 20,
    "region_name": 30,
    "region_tier": 20,
    "order_id": 12,
    "order_status": 20,
    "inventory_status": 10,
    "cashflow_id": 10,
    "flow_direction": 10,
    "flow_category": 50,
    "flow_category_cn": 50,
    "control_source": 30,
}
