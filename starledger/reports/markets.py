"""Sales and service levels by channel and region. Window functions run on aggregates, never on raw order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    rank,
    struct,
    when,
)

from starledger.functions.numbers import or_zero, ratio
from starledger.model import ALL, CHANNELS, ORDERS, REGIONS, TOTAL, Table
from starledger.operators.joins import join_totals_to_spine
from starledger.reports.totals import aggregates
from starledger.star import Source, Star

PERCENTILES = (50, 90, 99)


def fulfillment_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return fill rate, on-time rate, average delivery time and exception count by quarter, channel and region."""
    star = Star.open(spark, source)
    group_cols = ["quarter_seq", "business_quarter", "channel_name", "region_name"]
    return (
        star.label(star[ORDERS], *group_cols)
        .groupBy(*group_cols)
        .agg(
            *aggregates(ORDERS, "order_lines", "ordered_qty", "shipped_qty"),
            ratio(F.sum("shipped_qty"), F.sum("ordered_qty")).alias("fill_rate"),
            avg("on_time_flag").alias("on_time_order_rate"),
            avg("delivery_days").alias("avg_delivery_days"),
            count_if(F.col("order_status") != "Completed").alias("exception_orders"),
        )
    )


def channel_region_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales by channel and region, with each region's rank and share within the channel."""
    star = Star.open(spark, source)
    channel_window = Window.partitionBy("channel_name")
    return (
        star.label(star[ORDERS], "channel_name", "region_name")
        .groupBy("channel_name", "region_name")
        .agg(
            F.sum("net_sales").alias("net_sales"),
            F.sum("ordered_qty").alias("units"),
            avg("on_time_flag").alias("on_time_order_rate"),
        )
        .select(
            "*",
            rank()
            .over(channel_window.orderBy(F.col("net_sales").desc_nulls_last()))
            .alias("region_rank_in_channel"),
            ratio("net_sales", F.sum("net_sales").over(channel_window)).alias(
                "channel_region_share"
            ),
        )
    )


def channel_dependence(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each quarter's sales concentration across channels with positive sales.

    Returns the top channel, its share, the direct sales share and the effective number of channels (the inverse
    of the Herfindahl index).
    """
    star = Star.open(spark, source)
    group_cols = ["quarter_seq", "channel_name", "channel_type"]
    sales = F.col("net_sales")
    return (
        star.label(star[ORDERS], *group_cols)
        .groupBy(*group_cols)
        .agg(F.sum(sales).alias("net_sales"))
        .where(sales > 0)
        .groupBy("quarter_seq")
        .agg(
            count("*").alias("selling_channels"),
            min_by("channel_name", struct(-sales, "channel_name")).alias("top_channel"),
            ratio(F.max(sales), F.sum(sales)).alias("top_channel_share"),
            ratio(
                or_zero(F.sum(when(F.col("channel_type") == "Direct", sales))),
                F.sum(sales),
            ).alias("direct_share"),
            ratio(F.sum(sales) ** 2, F.sum(sales**2)).alias("effective_channels"),
        )
    )


def channel_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, order line count and on-time rate for every channel, including those with no orders."""
    return _aggregate_by_dimension(Star.open(spark, source), CHANNELS).select(
        "channel_key",
        "channel_name",
        "net_sales",
        F.col("order_lines").alias("order_count"),
        "on_time_order_rate",
    )


def region_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, share of all regions' sales and on-time rate for every region, including those with no orders."""
    sales_share = or_zero(
        ratio("net_sales", F.sum("net_sales").over(Window.partitionBy()))
    )
    return _aggregate_by_dimension(Star.open(spark, source), REGIONS).select(
        "region_key",
        "region_name",
        "net_sales",
        sales_share.alias("sales_share"),
        "on_time_order_rate",
    )


def approx_delivery_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Return approximate p50, p90 and p99 of delivery time and order value per quarter and channel.

    The relative rank error is at most 1/`accuracy`.
    """
    star = Star.open(spark, source)
    metric_cols = {"days": "delivery_days", "sales": "net_sales"}
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    percentiles_df = (
        star.label(
            star[ORDERS].dropna(subset=list(metric_cols.values())),
            "quarter_seq",
            "channel_name",
        )
        .groupBy("quarter_seq", "channel_name")
        .agg(
            count("*").alias("order_lines"),
            *[
                percentile_approx(col, quantiles, accuracy).alias(name)
                for name, col in metric_cols.items()
            ],
        )
    )
    return percentiles_df.select(
        "quarter_seq",
        "channel_name",
        "order_lines",
        *[
            F.col(name)[index].alias(f"{name}_p{percentile}")
            for name in metric_cols
            for index, percentile in enumerate(PERCENTILES)
        ],
    )


def approx_distinct_counts(
    spark: SparkSession, source: Source, lg_config_k: int = 14
) -> DataFrame:
    """Return approximate distinct order and product counts per region and period, including all rollups.

    Orders are scanned once to build HyperLogLog sketches per month and region. Quarters and totals merge those
    sketches, so a value that appears in several groups is counted once. With `lg_config_k=14` the standard error
    is 0.8%.
    """
    star = Star.open(spark, source)
    distinct_cols = {"approx_orders": "order_id", "approx_products": "product_key"}
    group_cols = ["month_label", "business_quarter", "region_name"]
    sketches_df = (
        star.label(star[ORDERS], *group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("order_lines"),
            *[
                hll_sketch_agg(col, lg_config_k).alias(name)
                for name, col in distinct_cols.items()
            ],
        )
    )
    return (
        sketches_df.withColumn(
            "period_label",
            explode(array("month_label", "business_quarter", lit(TOTAL))),
        )
        .withColumn("region_name", explode(array("region_name", lit(ALL))))
        .groupBy("period_label", "region_name")
        .agg(
            F.sum("order_lines").alias("order_lines"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ],
        )
    )


def _aggregate_by_dimension(star: Star, dimension: Table) -> DataFrame:
    agg_exprs = aggregates(ORDERS, "order_lines", "net_sales", "on_time_lines")
    members_df = join_totals_to_spine(
        star[dimension],
        dimension.key,
        star[ORDERS].groupBy(*dimension.key).agg(*agg_exprs),
    )
    return members_df.withColumn(
        "on_time_order_rate", or_zero(ratio("on_time_lines", "order_lines"))
    )
