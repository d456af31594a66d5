"""Monthly supply planning: net requirements, capacity and warehouse space allocation, and order fulfilment.

Plant sizes are skewed, from a few products to a third of the catalogue, so no job processes a plant in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from starledger.functions.labels import order_status
from starledger.functions.numbers import clip_negative
from starledger.functions.periods import month_key, step_value
from starledger.model import INTAKE, PRODUCTS, SUPPLY_PLAN
from starledger.operators.allocation import even_share, with_weighted_share
from starledger.operators.joins import lookup_join
from starledger.operators.revisions import get_latest_orders
from starledger.operators.stock import allocate_in_order
from starledger.sources.tables import write_table
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

PLANT_MONTH = ("plant_key", "month_key")

# Warehouse capacity per plant in units, keyed by the quarter in which it takes effect.
WAREHOUSE_SIZES = {1: 520, 7: 780, 10: 1100, 12: 1550, 13: 1850}

_PLAN_NUMERIC_COLUMNS = (
    "forecast_qty",
    "on_hand_qty",
    "planned_units",
    "capacity_units",
    "defect_rate",
    "space_weight",
)


@dataclass(frozen=True)
class StockRule:
    """Safety stock units for the given families (None for all) over a range of quarters. Matching rules are summed."""

    units: int
    families: Sequence[str] | None = None
    first_quarter: int = 1
    last_quarter: int | None = None

    def applies(self) -> Column:
        quarter = col("quarter_seq")
        condition = quarter >= self.first_quarter
        if self.last_quarter is not None:
            condition &= quarter <= self.last_quarter
        if self.families is not None:
            condition &= col("product_family").isin(*self.families)
        return condition


# A base level per family, raised for both in the growth quarters and again for L in its peak quarter.
STOCK_POLICY = (
    StockRule(65, families=("L",)),
    StockRule(45, families=("H",)),
    StockRule(20, families=("L", "H"), first_quarter=11),
    StockRule(35, families=("L",), first_quarter=13, last_quarter=13),
)


def clean_plan(star: Star) -> DataFrame:
    """Deduplicate the supply plan by month and product, and replace null or negative numeric values with 0."""
    return star.once(SUPPLY_PLAN).withColumns(
        {name: clip_negative(name) for name in _PLAN_NUMERIC_COLUMNS}
    )


def plan_with_safety_stock(star: Star, policy: Sequence[StockRule]) -> DataFrame:
    """Return plan rows for known months and products, adding `safety_stock` (0 before the product's launch)."""
    policy_units = sum(
        (when(rule.applies(), rule.units).otherwise(0) for rule in policy), lit(0)
    )
    is_launched = col("month_key") >= col("launch_month_key")
    return (
        star.label(clean_plan(star), "quarter_seq")
        .join(
            star[PRODUCTS].select("product_key", "product_family", "launch_month_key"),
            "product_key",
        )
        .withColumn(
            "safety_stock", when(is_launched, policy_units).otherwise(0).cast("bigint")
        )
    )


def net_requirements(
    spark: SparkSession, source: Source, policy: Sequence[StockRule] = STOCK_POLICY
) -> DataFrame:
    """Compute each product's safety stock and the units needed to cover it plus the forecast, independently per month."""
    net_requirement = clip_negative(
        col("forecast_qty") + col("safety_stock") - col("on_hand_qty")
    )
    plan = plan_with_safety_stock(Star.open(spark, source), policy)
    return plan.select(
        "month_key", "product_key", "safety_stock", net_requirement.alias("need_units")
    )


def ration_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each plant's monthly capacity to its products by planned units, or evenly if nothing is planned."""
    requirements = clean_plan(Star.open(spark, source)).select(
        "month_key",
        "product_key",
        "plant_key",
        col("planned_units").alias("need_units"),
        "capacity_units",
    )
    equal_share = even_share(
        col("pool_capacity"),
        col("pool_size"),
        col("product_key") == col("last_product"),
    )
    has_no_requirements = col("pool_weight") == col("pool_size")
    return allocate_pooled_capacity(requirements).select(
        "month_key",
        "product_key",
        "plant_key",
        "need_units",
        "pool_capacity",
        when(has_no_requirements, equal_share)
        .otherwise(col("share"))
        .alias("allocated_units"),
    )


def allocate_pooled_capacity(requirements: DataFrame) -> DataFrame:
    """Add each row's `share` of its plant's pooled `capacity_units`, along with the pool-level aggregates.

    The weight is `need_units` + 1, so a product with no requirement still has a small nonzero weight.
    """
    weighted = requirements.withColumn("weight", col("need_units") + 1)
    pools = weighted.groupBy(*PLANT_MONTH).agg(
        F.sum("capacity_units").alias("pool_capacity"),
        F.sum("weight").alias("pool_weight"),
        count("*").alias("pool_size"),
        F.max("product_key").alias("last_product"),
    )
    return with_weighted_share(
        lookup_join(weighted, pools, PLANT_MONTH),
        by=PLANT_MONTH,
        total="pool_capacity",
        weight="weight",
        weights="pool_weight",
        tie_break="product_key",
    )


def allocate_warehouse_space(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    sizes: Mapping[int, int] = WAREHOUSE_SIZES,
) -> DataFrame:
    """Allocate each plant's warehouse space to its products, and write the plant-months whose total weight is 0."""
    allocations = warehouse_space(Star.open(spark, source), sizes)
    zero_weight_pools = (
        allocations.where(col("pool_weight") == 0)
        .groupBy(*PLANT_MONTH)
        .agg(count("*").alias("products"))
    )
    write_table(
        zero_weight_pools,
        output_folder(spark, "warehouse-space", output),
        "plant_months_without_weights",
    )
    return allocations.drop("pool_weight")


def warehouse_space(
    star: Star, sizes: Mapping[int, int] = WAREHOUSE_SIZES
) -> DataFrame:
    """Compute each planned product's `allocated_qty` of warehouse space; null where its plant's `pool_weight` is 0."""
    product_weights = checkpointed(
        clean_plan(star).select("month_key", "product_key", "plant_key", "space_weight")
    )
    pools = star.label(
        product_weights.groupBy(*PLANT_MONTH).agg(
            F.sum("space_weight").alias("pool_weight")
        ),
        "quarter_seq",
    )
    pools = pools.select(
        *PLANT_MONTH,
        "pool_weight",
        step_value("quarter_seq", sizes).cast("bigint").alias("warehouse_capacity"),
    )
    allocations = with_weighted_share(
        lookup_join(product_weights, pools, PLANT_MONTH),
        by=PLANT_MONTH,
        total="warehouse_capacity",
        weight="space_weight",
        weights="pool_weight",
        tie_break="product_key",
    )
    return allocations.select(
        "month_key",
        "product_key",
        "plant_key",
        "warehouse_capacity",
        col("share").alias("allocated_qty"),
        "pool_weight",
    )


def fifo_allocate(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's planned monthly supply to its orders in FIFO order, with no carryover between months."""
    star = Star.open(spark, source)
    orders = (
        get_latest_orders(star[INTAKE], "order_date", "product_key", "ordered_qty")
        .where("product_key IS NOT NULL AND ordered_qty > 0")
        .withColumn("month_key", month_key("order_date"))
    )
    supply = clean_plan(star).select(
        *SUPPLY_PLAN.key, least("planned_units", "capacity_units").alias("supply_qty")
    )
    return allocate_in_order(
        orders, supply, by=SUPPLY_PLAN.key, queue=["order_date", "order_id"]
    ).select(
        "order_id",
        "month_key",
        "product_key",
        "ordered_qty",
        "allocated_qty",
        order_status("allocated_qty", "ordered_qty").alias("order_status"),
    )
