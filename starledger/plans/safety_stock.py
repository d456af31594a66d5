"""Size each product's safety stock from its historical demand and capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from starledger.functions.numbers import money, clip_negative, ratio
from starledger.functions.periods import DAYS_PER_MONTH
from starledger.model import CALENDAR, INVENTORY, PRODUCTION, PRODUCTS
from starledger.operators.joins import merge_by_key
from starledger.operators.ordering import running_sum
from starledger.star import Source, Star


def safety_stock_sizing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum safety stock that would have met all demand for each SKU, with its value and days of cover.

    Each month, production covers demand and replenishes the buffer, up to capacity. The drawdown is therefore
    independent of buffer size, so no search is needed: the safety stock is the maximum drawdown, and
    `critical_month_key` is the first month it occurs. Months with missing or negative demand or capacity
    are skipped.
    """
    star = Star.open(spark, source)
    measure_by_fact = {INVENTORY: "demand_qty", PRODUCTION: "capacity_allocated_units"}
    measures = (
        star[fact].select(*fact.key, name).where(col(name) >= 0)
        for fact, name in measure_by_fact.items()
    )
    observed = star.known(merge_by_key(INVENTORY.key, measures).dropna(), CALENDAR)

    window = Window.partitionBy("product_key").orderBy("month_key")
    # Same closed form as `roll_forward_inventory`: cumulative excess demand relative to its running minimum.
    excess_demand = running_sum(
        col("demand_qty") - col("capacity_allocated_units"), window
    )
    drawdown = col("excess") + clip_negative(-F.min("excess").over(window))
    stock = col("safety_stock")
    return (
        observed.withColumn("excess", excess_demand)
        .withColumn("drawn", drawdown)
        .groupBy("product_key")
        .agg(
            count("*").cast("int").alias("observed_months"),
            F.sum("demand_qty").alias("demand_qty"),
            F.max("drawn").alias("safety_stock"),
            min_by("month_key", struct(-col("drawn"), "month_key")).alias(
                "deepest_month"
            ),
        )
        .join(star[PRODUCTS], "product_key")
        .select(
            "product_key",
            "observed_months",
            "demand_qty",
            stock,
            when(stock > 0, col("deepest_month")).alias("critical_month_key"),
            money(stock * col("standard_unit_cost")).alias("safety_value"),
            ratio(
                stock.cast("double") * DAYS_PER_MONTH * col("observed_months"),
                "demand_qty",
            ).alias("cover_days"),
        )
    )
