"""Company-wide monthly and quarterly totals, from which the KPI reports derive their ratios.

Each fact table is aggregated to one row per month before any join, so it is scanned once and joins cannot fan out.
Downstream steps, including windows, process no more rows than the calendar dimension has.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, when

from starledger.functions.numbers import money, rounded_ratio
from starledger.model import CALENDAR, INVENTORY, LEDGER, ORDERS, PRODUCTION, Table
from starledger.operators.joins import join_totals_to_spine
from starledger.operators.ordering import running_sum
from starledger.sources.workspace import checkpointed
from starledger.star import Star

TOTALS = {
    ORDERS: {
        "order_lines": "count(*)",
        "net_sales": "sum(net_sales)",
        "cogs": "sum(cogs)",
        "stored_profit": "sum(gross_profit)",
        "ordered_qty": "sum(ordered_qty)",
        "shipped_qty": "sum(shipped_qty)",
        "on_time_lines": "sum(on_time_flag)",
        "flagged_lines": "count(on_time_flag)",
    },
    PRODUCTION: {
        "production_rows": "count(*)",
        "good_units": "sum(actual_good_units)",
        "defect_units": "sum(defect_units)",
        "produced_units": "sum(actual_good_units + defect_units)",
        "capacity_units": "sum(capacity_allocated_units)",
    },
    INVENTORY: {
        "inventory_rows": "count(*)",
        "ending_inventory_value": "sum(inventory_value)",
        "ending_inventory_qty": "sum(ending_inventory_qty)",
        "stockout_qty": "sum(stockout_qty)",
        "warehouse_capacity_qty": "sum(warehouse_capacity_qty)",
    },
    LEDGER: {
        "entry_count": "count(*)",
        "cash_inflow": "sum(amount) FILTER (WHERE flow_direction = 'Inflow')",
        "cash_outflow": "sum(amount) FILTER (WHERE flow_direction = 'Outflow')",
        "net_cashflow": "sum(signed_amount)",
    },
}


def aggregates(fact: Table, *metrics: str) -> list[Column]:
    """Return the aggregate expressions for the requested `TOTALS` metrics that belong to this fact table."""
    return [
        expr(sql_expr).alias(name)
        for name, sql_expr in TOTALS[fact].items()
        if name in metrics
    ]


def monthly_totals(star: Star, *metrics: str) -> DataFrame:
    """Join the requested `TOTALS` metrics to the calendar, filling months without data with 0."""
    fact_totals = [
        star[fact].groupBy(col(fact.month).alias("date_key")).agg(*agg_exprs)
        for fact in TOTALS
        if (agg_exprs := aggregates(fact, *metrics))
    ]
    return join_totals_to_spine(star[CALENDAR], ["date_key"], *fact_totals)


class OrderSummary(NamedTuple):
    """Order totals at three grains: month, product, and channel and region.

    `months` is grouped by `date_key`; `products` and `markets` are also grouped by `in_dim_date`.
    """

    months: DataFrame
    products: DataFrame
    markets: DataFrame


def summarise_orders(star: Star, *totals: Column) -> OrderSummary:
    """Aggregate orders at all three grains in a single scan and checkpoint the result for reuse."""
    orders = star.mark_known(star[ORDERS], CALENDAR).withColumnRenamed(
        ORDERS.month, "date_key"
    )
    grains = [
        ["date_key"],
        ["in_dim_date", "product_key"],
        ["in_dim_date", "channel_key", "region_key"],
    ]
    grain_id = (
        when(grouping("date_key") == 0, 0)
        .when(grouping("product_key") == 0, 1)
        .otherwise(2)
    )
    summary = orders.groupingSets(grains, *dict.fromkeys(sum(grains, []))).agg(
        grain_id.alias("grain"), *totals
    )
    summary = checkpointed(summary)
    return OrderSummary(
        *(summary.where(col("grain") == index) for index in range(len(grains)))
    )


def sum_by_quarter(months: DataFrame, *columns: str) -> DataFrame:
    """Sum monthly columns by quarter, preserving their data types."""
    sum_exprs = [
        F.sum(name).cast(months.schema[name].dataType).alias(name) for name in columns
    ]
    return months.groupBy("quarter_seq", "business_quarter").agg(*sum_exprs)


def quarterly_totals(star: Star, *metrics: str) -> DataFrame:
    """Return the requested `TOTALS` metrics for every quarter, assigning fact rows to quarters by their month."""
    return sum_by_quarter(monthly_totals(star, *metrics), *metrics)


def ledger_totals(star: Star, *metrics: str) -> DataFrame:
    """Aggregate ledger metrics by each entry's own `quarter_seq`, which can differ from the quarter of its month."""
    return star[LEDGER].groupBy("quarter_seq").agg(*aggregates(LEDGER, *metrics))


def closing_cash(period_col: str, cashflow_col: str = "net_cashflow") -> Column:
    """Return the cash balance at the end of each period, assuming an opening balance of 0."""
    return money(running_sum(cashflow_col, Window.orderBy(period_col))).alias(
        "closing_cash"
    )


def monthly_capacity_utilization() -> Column:
    """Return monthly capacity utilisation, rounded as in the marts, which average it to get the quarterly figure."""
    return rounded_ratio(col("good_units") + col("defect_units"), "capacity_units")
