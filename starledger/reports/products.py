"""Sales and profit contribution reports by SKU.

Orders are aggregated by product key before joining the product dimension, so a hot key adds only a few rows to the
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lit, struct, when

from starledger.functions.numbers import money, or_zero, ratio, rounded_quotient
from starledger.model import ORDERS, PRODUCTS
from starledger.operators.joins import join_totals_to_spine, enable_exchange_reuse
from starledger.operators.ordering import (
    descending_sort_keys,
    with_rank,
    with_running_sums,
)
from starledger.star import Source, Star


def sales_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, units, margin and share of quarterly sales by quarter, SKU, channel and region."""
    star = Star.open(spark, source)
    group_cols = ["quarter_seq", "business_quarter", "channel_name", "region_name"]
    orders = star.label(star[ORDERS], *group_cols)
    sales = enable_exchange_reuse(
        orders.groupBy(*group_cols, "product_key").agg(
            *_sum_columns("net_sales", "ordered_qty", "gross_profit")
        )
    )
    # One row per calendar quarter, so small enough to broadcast.
    quarter_totals = (
        sales.join(star[PRODUCTS], "product_key", "left_semi")
        .groupBy("quarter_seq")
        .agg(F.sum("net_sales").alias("quarter_sales"))
    )
    return (
        sales.join(star[PRODUCTS], "product_key")
        .join(broadcast(quarter_totals), "quarter_seq")
        .select(
            "quarter_seq",
            "business_quarter",
            "product_family",
            "sku",
            "product_name",
            "channel_name",
            "region_name",
            "net_sales",
            "ordered_qty",
            "gross_profit",
            ratio("gross_profit", "net_sales").alias("gross_margin"),
            ratio("net_sales", "quarter_sales").alias("quarter_sales_share"),
        )
    )


def sku_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, units, profit and margin for every SKU in the product dimension, including unsold SKUs."""
    star = Star.open(spark, source)
    product_totals = (
        star[ORDERS]
        .groupBy("product_key")
        .agg(*_sum_columns("net_sales", "ordered_qty", "gross_profit"))
    )
    return join_totals_to_spine(star[PRODUCTS], ["product_key"], product_totals).select(
        "sku",
        "product_name",
        "net_sales",
        "ordered_qty",
        "gross_profit",
        or_zero(ratio("gross_profit", "net_sales")).alias("gross_margin"),
    )


def product_contribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sold SKU's sales share and its dense rank by sales and by margin (compared to six decimal places)."""
    star = Star.open(spark, source)
    totals = (
        star[ORDERS]
        .groupBy("product_key")
        .agg(*_sum_columns("net_sales", "gross_profit"))
        .join(star[PRODUCTS].select("product_key"), "product_key")
    )
    criteria = {
        "sales_rank": col("net_sales"),
        "margin_rank": rounded_quotient("gross_profit", "net_sales", 6),
    }
    # Unpivot so that both rankings are computed in one pass, with one group per criterion.
    scores = totals.unpivot(
        totals.columns,
        [score.alias(name) for name, score in criteria.items()],
        "criterion",
        "score",
    )
    rank_cols = [
        F.max(when(col("criterion") == name, col("rank"))).alias(name)
        for name in criteria
    ]
    ranked_scores = with_rank(scores, by=["criterion"], highest="score", dense=True)
    ranked_products = ranked_scores.groupBy(*totals.columns).agg(*rank_cols)
    total_sales = (
        ranked_scores.where(col("criterion") == "sales_rank")
        .agg(F.sum("net_sales"))
        .scalar()
    )
    return ranked_products.join(star[PRODUCTS], "product_key").select(
        "sku",
        "product_name",
        "product_family",
        "net_sales",
        "gross_profit",
        ratio("gross_profit", "net_sales").alias("gross_margin"),
        ratio("net_sales", total_sales).alias("sales_share"),
        "sales_rank",
        "margin_rank",
    )


def sku_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each quarter's SKUs with positive sales in descending order, with their share and cumulative share."""
    star = Star.open(spark, source)
    sales = _aggregate_by_quarter_and_sku(star, star[ORDERS], "net_sales").where(
        col("net_sales") > 0
    )
    ranked = with_running_sums(
        sales.select("quarter_seq", "sku", "net_sales"),
        by=["quarter_seq"],
        order=[*descending_sort_keys("net_sales"), "sku"],
        before={"skus_ahead": lit(1), "sales_ahead": "net_sales"},
        overall={"quarter_sales": "net_sales"},
    )
    return ranked.select(
        "quarter_seq",
        "sku",
        (col("skus_ahead") + 1).alias("position"),
        "net_sales",
        ratio("net_sales", "quarter_sales").alias("sales_share"),
        ratio(col("sales_ahead") + col("net_sales"), "quarter_sales").alias(
            "cumulative_share"
        ),
    )


def top_skus_by_market(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return the best-selling SKUs per channel and region, including ties, with their share of that market."""
    star = Star.open(spark, source)
    market_cols = ["channel_name", "region_name"]
    sales = (
        star.label(star[ORDERS].where(col("net_sales").isNotNull()), *market_cols)
        .groupBy(*market_cols, "product_key")
        .agg(*_sum_columns("net_sales"))
        .join(star[PRODUCTS], "product_key")
    )
    # One row per channel and region, so small enough to broadcast.
    market_totals = sales.groupBy(*market_cols).agg(
        F.sum("net_sales").alias("market_sales")
    )
    # Spark pushes the rank filter below the shuffle (WindowGroupLimit), so no task receives a whole market.
    rank = F.rank().over(
        Window.partitionBy(*market_cols).orderBy(col("net_sales").desc())
    )
    top_skus = sales.withColumn("sales_rank", rank).where(col("sales_rank") <= top)
    return top_skus.join(broadcast(market_totals), market_cols).select(
        *market_cols,
        "sku",
        "sales_rank",
        "net_sales",
        ratio("net_sales", "market_sales").alias("market_share"),
    )


def margin_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each SKU's quarter-over-quarter profit change into price, discount, cost and volume effects.

    The first three compare the current quarter with the previous one scaled to the same units. The volume effect is
    the residual, so the four always sum to the total change.
    """
    star = Star.open(spark, source)
    amount_cols = ["gross_sales", "net_sales", "cogs"]
    orders = star[ORDERS].where(col("ordered_qty") > 0).dropna(subset=amount_cols)
    metrics = struct(
        "quarter_seq",
        "ordered_qty",
        "gross_sales",
        (col("gross_sales") - col("net_sales")).alias("discount"),
        "cogs",
        money(col("net_sales") - col("cogs")).alias("profit"),
    )
    current, previous = col("now"), col("then")
    consecutive_quarters = (
        _aggregate_by_quarter_and_sku(star, orders, "ordered_qty", *amount_cols)
        .withColumn("now", metrics)
        .withColumn(
            "then",
            lag(current).over(Window.partitionBy("product_key").orderBy("quarter_seq")),
        )
        .where(previous["quarter_seq"] == current["quarter_seq"] - 1)
    )

    def volume_adjusted_change(field: str) -> Column:
        numerator = (
            current[field] * previous["ordered_qty"]
            - previous[field] * current["ordered_qty"]
        )
        return money(rounded_quotient(numerator, previous["ordered_qty"], 2))

    explained_change = col("price_effect") + col("discount_effect") + col("cost_effect")
    return consecutive_quarters.select(
        "quarter_seq",
        "sku",
        previous["profit"].alias("previous_profit"),
        current["profit"].alias("profit"),
        volume_adjusted_change("gross_sales").alias("price_effect"),
        (-volume_adjusted_change("discount")).alias("discount_effect"),
        (-volume_adjusted_change("cogs")).alias("cost_effect"),
    ).withColumn(
        "volume_effect",
        money(col("profit") - col("previous_profit") - explained_change),
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _aggregate_by_quarter_and_sku(
    star: Star, orders: DataFrame, *columns: str
) -> DataFrame:
    totals = (
        star.label(orders, "quarter_seq")
        .groupBy("quarter_seq", "product_key")
        .agg(*_sum_columns(*columns))
    )
    return totals.join(star[PRODUCTS].select("product_key", "sku"), "product_key")
