"""Demand planning reports on order intake: order backlog and forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    expr,
    lead,
    max_by,
    when,
)

from starledger.functions.numbers import money, clip_negative, or_zero, ratio
from starledger.functions.periods import month_key
from starledger.model import CALENDAR, INTAKE, PRODUCTS, SUPPLY_PLAN
from starledger.operators.calendar import explode_by_month
from starledger.operators.joins import union_by_name
from starledger.operators.revisions import get_latest_orders
from starledger.star import Source, Star

_OPEN_ORDER_CONDITION = "product_key IS NOT NULL AND ordered_qty > 0 AND shipped_qty IS NULL AND shipped_date IS NULL"


def order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return a point-in-time snapshot of open orders per product at each month end.

    Each order uses its highest revision received by then, so late-arriving messages never change an earlier month.
    Any shipment confirmation closes the order, even for a partial shipment.
    """
    star = Star.open(spark, source)
    state_cols = [
        "is_open",
        "product_key",
        "order_date",
        "promise_days",
        "ordered_qty",
        "net_sales",
    ]
    # The window input is pre-aggregated to at most one row per order and month.
    order_window = Window.partitionBy("order_id").orderBy("known_from")
    open_versions_df = (
        star[INTAKE]
        .withColumn("is_open", expr(_OPEN_ORDER_CONDITION))
        .groupBy("order_id", month_key("received_at").alias("known_from"))
        .agg(
            F.max("revision").alias("revision"),
            *[max_by(name, "revision").alias(name) for name in state_cols],
        )
        .withColumn("highest", F.max("revision").over(order_window))
        .where("revision = highest")
        .withColumn("replaced_in", lead("known_from").over(order_window))
        .where("is_open")
    )
    is_overdue = datediff("month_end", "order_date") > col("promise_days")
    return (
        explode_by_month(open_versions_df, star[CALENDAR], "known_from", "replaced_in")
        .groupBy("month_key", "product_key")
        .agg(
            count("*").alias("open_orders"),
            F.sum("ordered_qty").alias("open_qty"),
            money(or_zero(F.sum("net_sales"))).alias("open_value"),
            or_zero(F.sum(when(is_overdue, col("ordered_qty")))).alias("overdue_qty"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def forecast_vs_actual(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast error and bias against order intake, per quarter and product.

    Only months in the supply plan are included. Absolute error is computed per month, so over- and under-forecasts
    don't cancel out.
    """
    star = Star.open(spark, source)
    forecast_df = (
        star[SUPPLY_PLAN]
        .select(*SUPPLY_PLAN.key, clip_negative("forecast_qty").alias("forecast"))
        .distinct()
    )
    actual_df = get_latest_orders(
        star[INTAKE], "order_date", "product_key", "ordered_qty"
    ).select(
        month_key("order_date").alias("month_key"),
        "product_key",
        clip_negative("ordered_qty").alias("actual"),
    )
    plan_months_df = star.label(
        star[SUPPLY_PLAN].select("month_key").distinct(), "quarter_seq"
    )
    forecast = col("forecast")
    actual = col("actual")
    return (
        union_by_name([forecast_df, actual_df])
        # Safe to broadcast: at most one row per calendar month.
        .join(broadcast(plan_months_df), "month_key")
        .groupBy("quarter_seq", *SUPPLY_PLAN.key)
        .agg(*[or_zero(F.sum(name)).alias(name) for name in ("forecast", "actual")])
        .where((forecast > 0) | (actual > 0))
        .groupBy("quarter_seq", "product_key")
        .agg(
            F.sum(forecast).alias("forecast_qty"),
            F.sum(actual).alias("actual_qty"),
            F.sum(F.abs(forecast - actual)).alias("absolute_error_qty"),
            or_zero(F.sum(when(forecast == 0, actual))).alias("unplanned_qty"),
            ratio(F.sum(forecast - actual), F.sum(actual)).alias("bias"),
            ratio(F.sum(F.abs(forecast - actual)), F.sum(actual)).alias("error_rate"),
        )
        .where(col("product_key").isin(star[PRODUCTS].select("product_key")))
    )
