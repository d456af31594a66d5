"""Predefined analyses built from the named measures, and an entry point for ad hoc queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from starledger.functions.labels import fill_unmapped
from starledger.functions.numbers import money, ratio
from starledger.measures.definitions import MEASURES, Measure, MeasureSet
from starledger.measures.evaluation import evaluate
from starledger.measures.selection import NOT_NULL, Field, Selection, Where
from starledger.model import ALL, CALENDAR, INVENTORY, LEDGER, ORDERS, PRODUCTS, TOTAL
from starledger.operators.joins import union_by_name
from starledger.star import Source, Star

SALES_MEASURES = (
    "total_sales",
    "gross_profit",
    "cogs",
    "ordered_units",
    "shipped_units",
    "gross_margin",
    "fill_rate",
    "on_time_order_rate",
    "average_delivery_days",
    "average_selling_price",
)
SUPPLY_MEASURES = (
    "produced_units",
    "capacity_units",
    "capacity_utilization",
    "stockout_units",
    "warehouse_utilization",
    "ending_inventory",
    "inventory_value",
    "days_of_supply",
)
CASH_MEASURES = ("cash_inflow", "cash_outflow", "net_cashflow", "closing_cash")
CROSS_FACT_MEASURES = (
    "total_sales",
    "sales_qoq",
    "inventory_turnover",
    "capacity_utilization",
    "ending_inventory",
    "closing_cash",
)

# The high-end product family sold through partner channels in the core markets.
PARTNER_SLICE = {
    "quarter_seq": (5, 6, 9, 12, 13),
    "product_family": "H",
    "channel_type": ("Retail", "Distributor"),
    "region_tier": "Core",
}

_KNOWN_MONTHS_AND_PRODUCTS = {"date_key": NOT_NULL, "product_key": NOT_NULL}


def adhoc_measure_query(
    spark: SparkSession,
    source: Source,
    measures: Iterable[Measure | str] = tuple(MEASURES),
    by: Sequence[str] = ("business_quarter", "product_family"),
    where: Where | None = None,
) -> DataFrame:
    """Evaluate named or custom measures at any grain and with any filters. Defaults to all named measures."""
    return evaluate(Star.open(spark, source), measures, by, where)


def slice_measures(
    spark: SparkSession,
    source: Source,
    measures: Iterable[Measure | str] = CROSS_FACT_MEASURES,
    by: Sequence[str] = ("quarter_seq", "channel_name"),
    where: Where | None = PARTNER_SLICE,
) -> DataFrame:
    """Evaluate measures from all four fact tables with four slicers, each filtering only its related fact tables."""
    return evaluate(Star.open(spark, source), measures, by, where)


def sales_measures_cube(
    spark: SparkSession,
    source: Source,
    by: Sequence[str] = (
        "business_quarter",
        "product_family",
        "channel_name",
        "region_name",
    ),
    where: Where | None = None,
) -> DataFrame:
    """Compute a cube of the sales measures over the `by` columns, labelling rolled-up columns as (all).

    Orders are pre-aggregated to the finest grain, so only the aggregated rows are replicated for each grouping set.
    """
    measure_set = MeasureSet(SALES_MEASURES)
    fields = [Field.named(name) for name in by]
    names = [field.name for field in fields]
    orders = Selection(where).rows(Star.open(spark, source), ORDERS, fields)
    labels = [
        fill_unmapped(col(field.alias).cast("string")).alias(field.name)
        for field in fields
    ]
    pre_aggregated = orders.groupBy(*labels).agg(*measure_set.aggregates())
    return (
        pre_aggregated.cube(*names)
        .agg(*measure_set.subtotals())
        .fillna(ALL, names)
        .select(*names, *measure_set.values())
    )


def supply_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return production and inventory per family by month, quarter and total. Inventory is as of each period's last month."""
    return evaluate(
        Star.open(spark, source),
        SUPPLY_MEASURES,
        by=["product_family"],
        where=_KNOWN_MONTHS_AND_PRODUCTS,
        periods=["month_label", "business_quarter", TOTAL],
        keep_empty=True,
    )


def cash_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return inflow, outflow, net and closing cash by month, category and direction. The first two ignore direction."""
    star = Star.open(spark, source)
    filtered_star = star.replace(fact_cashflow=star.known(star[LEDGER], CALENDAR))
    return evaluate(
        filtered_star, CASH_MEASURES, by=["date_key", "flow_category", "flow_direction"]
    )


def sales_qoq(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarter-over-quarter sales per SKU, including SKUs that start or stop selling."""
    measures = ["total_sales", "previous_sales", "sales_qoq"]
    return evaluate(
        Star.open(spark, source),
        measures,
        by=["quarter_seq", "sku"],
        where=_KNOWN_MONTHS_AND_PRODUCTS,
    )


def inventory_turnover(spark: SparkSession, source: Source) -> DataFrame:
    """Return quarterly COGS divided by average month-end inventory value, per SKU and company-wide as (all)."""
    star = Star.open(spark, source)
    costs = star[ORDERS].select(
        col("order_date_key").alias("month_key"), "product_key", "cogs"
    )
    inventory = star[INVENTORY].select("month_key", "product_key", "inventory_value")
    # Set one bit per month of the quarter with a non-null inventory value; the average covers only those months.
    month_bit = when(
        isnotnull("inventory_value"), expr("shiftleft(1, month_in_quarter)")
    )

    def aggregate_by_quarter(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy("quarter_seq", group_col).agg(
            money(F.sum("cogs")).alias("cogs"),
            F.sum("inventory_value").alias("inventory_value"),
            bit_or("valued_months").alias("valued_months"),
        )

    facts = star.label(
        union_by_name([costs, inventory]), "quarter_seq", "month_in_quarter"
    )
    per_product = aggregate_by_quarter(
        facts.withColumn("valued_months", month_bit), "product_key"
    )
    with_rollup = per_product.join(star[PRODUCTS], "product_key").withColumn(
        "sku", explode(array("sku", lit(ALL)))
    )
    return (
        aggregate_by_quarter(with_rollup, "sku")
        .withColumn(
            "avg_inventory_value", ratio("inventory_value", bit_count("valued_months"))
        )
        .withColumn("inventory_turnover", ratio("cogs", "avg_inventory_value"))
        .drop("inventory_value", "valued_months")
    )
