"""Drill-through from a report metric to its underlying orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from starledger.measures.selection import Selection, Where
from starledger.model import ORDERS
from starledger.operators.ordering import with_rank
from starledger.star import Source, Star

# Partner-channel orders from the last four quarters, excluding frontier markets.
RECENT_PARTNER_ORDERS = {
    "quarter_seq": range(11, 15),
    "channel_type": ("Retail", "Distributor"),
    "region_tier": lambda tier: tier != "Frontier",
}
PROBLEM_ORDER_CONDITION = "order_status <> 'Completed' OR shipped_date IS NULL OR shipped_date > promised_date"

_COLUMNS = (
    "order_id",
    "order_date",
    "promised_date",
    "shipped_date",
    "product_key",
    "net_sales",
    "order_status",
)


def order_drillthrough(
    spark: SparkSession,
    source: Source,
    where: Where | None = RECENT_PARTNER_ORDERS,
    condition: Column | str = PROBLEM_ORDER_CONDITION,
) -> DataFrame:
    """Return the orders that match `where` and `condition`, ranked by net sales in descending order.

    The default condition matches short-shipped, late and unshipped orders. Rows that tie on `net_sales` and
    `order_id` share a position.
    """
    star = Star.open(spark, source)
    selection = Selection(where)
    orders = (
        selection.rows(star, ORDERS, among=selection.narrowed(star, ORDERS))
        .where(condition)
        .select(*_COLUMNS)
    )
    ranked_df = with_rank(orders, highest="net_sales", then=["order_id"])
    # Include the partition ID in the sort key so that duplicates of one order don't skew a single task.
    sorted_df = ranked_df.withColumn("origin", spark_partition_id()).orderBy(
        "rank", "origin"
    )
    return sorted_df.select(col("rank").alias("position"), *_COLUMNS)
