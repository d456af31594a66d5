"""Top-down allocation of totals: overheads to orders and products, and revenue to order lines."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from starledger.functions.numbers import (
    from_cents,
    or_zero,
    ratio,
    rounded_quotient,
    to_cents,
)
from starledger.model import CALENDAR, CONTROLS, INVENTORY, LEDGER, ORDERS, PRODUCTS
from starledger.operators.allocation import allocate, even_share, split_in_parts
from starledger.operators.joins import lookup_join, union_by_name
from starledger.sources.workspace import checkpointed
from starledger.star import Source, Star

# Relative weights for splitting a quarter's revenue across its three months.
REVENUE_PHASING = (28, 31, 36)
# The fraction of list price that is realised after discounts.
PRICE_REALISATION = Decimal("0.94")


def allocate_largest_remainder(
    spark: SparkSession, source: Source, category: str = "freight"
) -> DataFrame:
    """Allocate a category's monthly ledger total to that month's orders by units shipped, exact to the cent."""
    star = Star.open(spark, source)
    monthly_totals = (
        star[LEDGER]
        .where(col("flow_category") == category)
        .groupBy(col("date_key").alias("month_key"))
        .agg(to_cents(F.sum("signed_amount")).alias("cents"))
    )
    shipments = (
        star[ORDERS]
        .where("order_date_key IS NOT NULL AND shipped_qty > 0")
        .select(
            col("order_date_key").alias("month_key"),
            "order_id",
            col("shipped_qty").alias("weight"),
        )
    )
    allocations = allocate(
        shipments,
        monthly_totals,
        by=["month_key"],
        member="order_id",
        weight="weight",
        total="cents",
    )
    return allocations.select(
        "month_key", "order_id", "weight", from_cents("share").alias("allocated_amount")
    )


def allocate_evenly(
    spark: SparkSession, source: Source, category: str = "depot_rent"
) -> DataFrame:
    """Split a category's monthly spend evenly across stocked products; the highest product key gets the remainder."""
    star = Star.open(spark, source)
    monthly_totals = (
        star[LEDGER]
        .where((col("flow_category") == category) & (col("amount") > 0))
        .groupBy(col("date_key").alias("month_key"))
        .agg(to_cents(F.sum("amount")).alias("cents"))
    )
    stocked_products = star[INVENTORY].select("month_key", "product_key").distinct()
    monthly_pools = (
        stocked_products.groupBy("month_key")
        .agg(
            count("*").alias("member_count"), F.max("product_key").alias("last_member")
        )
        .join(monthly_totals, "month_key", "left")
    )
    share = even_share(
        or_zero("cents"), col("member_count"), col("product_key") == col("last_member")
    )
    return lookup_join(stocked_products, monthly_pools, ["month_key"]).select(
        "month_key",
        "product_key",
        "member_count",
        from_cents(share).alias("allocated_amount"),
    )


def disaggregate_controls(
    spark: SparkSession, source: Source, phasing: Sequence[int] = REVENUE_PHASING
) -> DataFrame:
    """Split each family's quarterly revenue control total across months, then across orders by units ordered.

    Each level sums to its parent total. A month with no orders keeps its amount on a row with a null `order_id`.
    """
    star = Star.open(spark, source)
    controls = _revenue_controls(star, "quarter_seq").withColumn(
        "cents", to_cents("revenue")
    )
    monthly_totals = (
        split_in_parts(controls, "cents", [lit(weight) for weight in phasing])
        .withColumnRenamed("part", "month_in_quarter")
        .join(star[CALENDAR], ["quarter_seq", "month_in_quarter"])
        .select(
            "quarter_seq",
            col("date_key").alias("month_key"),
            "product_family",
            col("share").alias("cents"),
        )
    )
    monthly_totals = checkpointed(monthly_totals)
    group_keys = ["month_key", "product_family"]
    order_lines = star.label(
        star[ORDERS].where(col("ordered_qty") > 0), "product_family"
    ).select(
        col("order_date_key").alias("month_key"),
        "product_family",
        "order_id",
        "ordered_qty",
    )
    # Add a zero-weight placeholder row per group. Its share is null if and only if the group has no orders.
    placeholders = monthly_totals.select(*group_keys, lit(0).alias("ordered_qty"))
    allocations = allocate(
        union_by_name([order_lines, placeholders]),
        monthly_totals,
        by=group_keys,
        member="order_id",
        weight="ordered_qty",
        total="cents",
    )
    return allocations.where(
        "quarter_seq IS NOT NULL AND (order_id IS NOT NULL OR share IS NULL)"
    ).select(
        "quarter_seq",
        *group_keys,
        "order_id",
        from_cents("cents").alias("month_amount"),
        from_cents(coalesce("share", "cents")).alias("allocated_amount"),
    )


def implied_units(
    spark: SparkSession, source: Source, realisation: Decimal = PRICE_REALISATION
) -> DataFrame:
    """Estimate units (minimum 1) from each book's revenue and the family's blended realised price for the quarter."""
    star = Star.open(spark, source)
    sales_mix = (
        star.label(star[ORDERS].where(col("ordered_qty") > 0), "quarter_seq")
        .groupBy("quarter_seq", "product_key")
        .agg(F.sum("ordered_qty").alias("units"))
        .join(star[PRODUCTS].where(col("list_price") > 0), "product_key")
        .groupBy("quarter_seq", "product_family")
        .agg(
            F.sum("units").alias("units"),
            (F.sum(col("units") * col("list_price")) * realisation).alias("value"),
        )
    )
    estimated_units = greatest(
        rounded_quotient(col("revenue") * col("units"), "value", 0), lit(1)
    )
    revenues = _revenue_controls(star, "book_id", "quarter_seq")
    return lookup_join(
        revenues, sales_mix, ["quarter_seq", "product_family"], "left"
    ).select(
        *revenues.columns,
        ratio("value", "units").alias("blended_price"),
        when(col("value").isNotNull(), estimated_units)
        .cast("bigint")
        .alias("implied_units"),
    )


def _revenue_controls(star: Star, *group_keys: str) -> DataFrame:
    controls = star[CONTROLS].where(
        (col("control_kind") == "sales") & col("member_code").isNotNull()
    )
    return controls.groupBy(
        *group_keys, col("member_code").alias("product_family")
    ).agg(F.sum("amount").alias("revenue"))
