"""Monthly inventory roll-forward and sequential allocation of supply to orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, least, lit

from starledger.functions.numbers import clip_negative
from starledger.operators.joins import lookup_join
from starledger.operators.ordering import running_sum, with_running_sums


def roll_forward_inventory(
    movements: DataFrame, opening: Column | int = 0
) -> DataFrame:
    """Add beginning, shipped, stockout and ending quantities to each product's monthly receipts and demand.

    Unmet demand is lost, so ending = max(0, previous ending + receipts - demand). This is Lindley's recursion
    ("The theory of queues with a single server", 1952), whose closed form needs no loop: the unconstrained running
    balance plus its largest shortfall so far. Each window partition has only one row per month.
    """
    window = Window.partitionBy("product_key").orderBy("month_key")
    receipts = col("production_receipts_qty")
    demand = col("demand_qty")
    balance = col("_balance")
    return (
        movements.withColumn(
            "_balance", running_sum(receipts - demand, window) + opening
        )
        .withColumn(
            "ending_inventory_qty",
            balance + clip_negative(-F.min(balance).over(window)),
        )
        .withColumn(
            "beginning_inventory_qty",
            coalesce(lag("ending_inventory_qty").over(window), lit(opening)),
        )
        .withColumn(
            "shipped_qty",
            col("beginning_inventory_qty") + receipts - col("ending_inventory_qty"),
        )
        .withColumn("stockout_qty", demand - col("shipped_qty"))
        .drop("_balance")
    )


def allocate_in_order(
    orders: DataFrame, supply: DataFrame, *, by: Sequence[str], queue: Sequence[str]
) -> DataFrame:
    """Add `allocated_qty` by filling each group's orders from its `supply_qty` in `queue` order.

    Groups without supply are allocated nothing. Skewed groups, such as best-sellers, may have any number of orders.
    """
    queued = with_running_sums(
        lookup_join(orders, supply, by, "left"),
        by=by,
        order=queue,
        before={"_claimed": "ordered_qty"},
    )
    remaining_supply = clip_negative(col("supply_qty") - col("_claimed"))
    return queued.select(
        *orders.columns, least("ordered_qty", remaining_supply).alias("allocated_qty")
    )
