"""Inventory fact table: stock per product, rolled forward over the whole calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starledger.facts.production import production_rows
from starledger.functions.labels import THRESHOLDS, Thresholds, stock_status
from starledger.functions.numbers import money, or_zero, rounded_quotient
from starledger.functions.periods import DAYS_PER_MONTH, month_key
from starledger.model import CALENDAR, INTAKE, INVENTORY, PRODUCTS
from starledger.operators.joins import cross_join_members, union_by_name
from starledger.operators.revisions import get_latest_orders
from starledger.operators.stock import roll_forward_inventory
from starledger.plans.supply import clean_plan, warehouse_space
from starledger.sources.tables import write_table
from starledger.sources.workspace import checkpointed
from starledger.star import Source, Star

# Days of supply reported when there is stock on hand but no demand.
NO_DEMAND_COVER_DAYS = 90


def build_inventory_fact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the inventory fact from order intake and the supply plan, and return its stock columns.

    The table is written partitioned by month. Inventory value and days of supply are stored at the precision they
    are returned in, so no values are lost. Read them with `Star.as_stored`.
    """
    star = Star.open(spark, source)
    orders = get_latest_orders(
        star[INTAKE], "order_date", "product_key", "ordered_qty"
    ).where(col("ordered_qty") > 0)
    fact = checkpointed(
        inventory_rows(
            star, orders, production_rows(clean_plan(star)), warehouse_space(star)
        )
    )
    write_table(
        fact,
        star.output_folder("inventory-fact", output),
        INVENTORY.name,
        INVENTORY.month,
    )
    return fact.drop("warehouse_capacity_qty")


def inventory_rows(
    star: Star,
    orders: DataFrame,
    production: DataFrame,
    capacity: DataFrame,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return one inventory fact row per month and product. Stock starts at 0, and unmet demand is not backordered."""
    key_cols = list(INVENTORY.key)
    inputs = {
        "demand_qty": orders.groupBy(month_key("order_date"), "product_key").agg(
            F.sum("ordered_qty")
        ),
        "production_receipts_qty": production.select(*key_cols, "actual_good_units"),
        "warehouse_capacity_qty": capacity.select(*key_cols, "allocated_qty"),
    }
    spine = cross_join_members(
        star[PRODUCTS].select(
            "product_key", "standard_unit_cost", lit(True).alias("on_grid")
        ),
        star[CALENDAR].select(col("date_key").alias("month_key")),
    )
    # Repartition by product so that the aggregation and the roll-forward windows share one shuffle.
    movements = (
        union_by_name(
            [spine, *[df.toDF(*key_cols, name) for name, df in inputs.items()]]
        )
        .repartition("product_key")
        .groupBy(*key_cols)
        .agg(
            *[F.max(name).alias(name) for name in ("on_grid", "standard_unit_cost")],
            *[or_zero(F.sum(name)).alias(name) for name in inputs],
        )
        .where("on_grid")
    )
    ending_qty = col("ending_inventory_qty")
    has_demand = col("demand_qty") > 0
    days_of_supply = (
        when(has_demand, rounded_quotient(ending_qty * DAYS_PER_MONTH, "demand_qty", 1))
        .when(ending_qty > 0, NO_DEMAND_COVER_DAYS)
        .otherwise(0)
    )
    return (
        roll_forward_inventory(movements)
        .withColumn("inventory_value", money(ending_qty * col("standard_unit_cost")))
        .withColumn("days_of_supply", days_of_supply.cast("decimal(20,1)"))
        .withColumn(
            "inventory_status",
            stock_status("stockout_qty", "days_of_supply", has_demand, thresholds),
        )
        .select(*INVENTORY.columns)
    )
