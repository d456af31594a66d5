"""Sales fact table: intake orders with their prices, costs, payment terms and fulfilment status."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, isnotnull, isnull, when

from starledger.concurrency import run_concurrently
from starledger.functions.labels import map_code, order_status
from starledger.functions.numbers import indicator, money, or_zero, rounded_quotient
from starledger.functions.periods import month_key
from starledger.functions.rules import first_failed_rule
from starledger.model import CHANNELS, INTAKE, ORDERS, Table
from starledger.operators.revisions import ACCEPTANCE_RULES, get_latest_orders
from starledger.sources.tables import write_table
from starledger.sources.workspace import checkpointed
from starledger.star import Source, Star

# Payment terms in days by channel type, and the minimum share of list price used to derive gross from net sales.
PAYMENT_TERMS = {"Direct": 0, "Retail": 15, "Distributor": 30}
MIN_PRICE_FACTOR = Decimal("0.80")

REJECTED_ORDERS_TABLE = "refused_orders"

_INTAKE_COLUMNS = [
    name
    for name in INTAKE.columns
    if name not in ("order_id", "received_at", "order_note")
]
_AMOUNT_COLUMNS = (
    "unit_price",
    "gross_sales",
    "discount_amount",
    "net_sales",
    "cogs",
    "gross_profit",
)


def build_sales_fact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the sales fact partitioned by order month and return the derived columns.

    Rejected orders are written to a separate table with a reason. Amounts are stored at the precision they are
    returned in, so no values are lost. Read them with `Star.as_stored`.
    """
    star = Star.open(spark, source)
    output_dir = star.output_folder("sales-fact", output)
    accepted, rejected = screen_orders(star, CHANNELS)
    fact = derive_sales_rows(star, accepted)
    write_fact = partial(write_table, fact, output_dir, ORDERS.name, ORDERS.month)
    run_concurrently(
        spark,
        [write_fact, partial(write_table, rejected, output_dir, REJECTED_ORDERS_TABLE)],
    )
    return fact.select(
        "order_id",
        *ORDERS.dimensions.values(),
        "promised_date",
        "ordered_qty",
        "shipped_qty",
        *_AMOUNT_COLUMNS,
        "delivery_days",
        "on_time_flag",
        "full_fill_flag",
        "order_status",
        "payment_term_days",
    )


def screen_orders(star: Star, *required: Table) -> tuple[DataFrame, DataFrame]:
    """Validate the latest revision of each intake order and return (accepted, rejected).

    A valid order has a positive quantity and value, and a matching key in each `required` dimension. Rejected orders
    get a `reason` column.
    """
    orders = get_latest_orders(star[INTAKE], *_INTAKE_COLUMNS).withColumn(
        "order_date_key", month_key("order_date")
    )
    foreign_key_rules = {
        f"not_in_{dimension.name}": f"in_{dimension.name}" for dimension in required
    }
    reason = first_failed_rule({**ACCEPTANCE_RULES, **foreign_key_rules})
    validated = checkpointed(
        star.mark_known(orders, *required).select(
            *orders.columns, reason.alias("reason")
        )
    )
    return validated.where(isnull("reason")).drop("reason"), validated.where(
        isnotnull("reason")
    )


def derive_sales_rows(star: Star, orders: DataFrame) -> DataFrame:
    """Transform accepted orders into sales fact rows. Amounts are based on ordered, not shipped, quantity."""
    net_sales = col("net_sales")
    ordered_qty = col("ordered_qty")
    shipped_qty = or_zero("shipped_qty")
    factor = col("price_factor")
    gross_sales = rounded_quotient(
        net_sales,
        when(factor < MIN_PRICE_FACTOR, MIN_PRICE_FACTOR).otherwise(factor),
        2,
    )
    enriched = star.label(
        orders, "channel_type", "price_factor", how="left"
    ).withColumns(
        {
            "promised_date": date_add("order_date", "promise_days"),
            "shipped_qty": shipped_qty,
            "unit_price": rounded_quotient(net_sales, ordered_qty, 2),
            "gross_sales": gross_sales,
            "cogs": col("unit_cost") * ordered_qty,
            "delivery_days": datediff("shipped_date", "order_date"),
            "on_time_flag": on_time_flag(),
            "full_fill_flag": indicator(shipped_qty == ordered_qty),
            "order_status": order_status(shipped_qty, ordered_qty),
            "payment_term_days": map_code("channel_type", PAYMENT_TERMS),
        }
    )
    margin_cols = {
        "discount_amount": col("gross_sales") - net_sales,
        "gross_profit": net_sales - col("cogs"),
    }
    return widen_amount_columns(
        enriched.withColumns(margin_cols).select(*ORDERS.columns)
    )


def widen_amount_columns(orders: DataFrame) -> DataFrame:
    """Cast the amount columns to a decimal type wide enough for any value derived from an intake order."""
    return orders.withColumns({name: money(name) for name in _AMOUNT_COLUMNS})


def on_time_flag() -> Column:
    """Return 1 if an intake order was shipped in full within its promised number of days, else 0."""
    is_on_time = datediff("shipped_date", "order_date") <= col("promise_days")
    return indicator((col("shipped_qty") == col("ordered_qty")) & is_on_time)
