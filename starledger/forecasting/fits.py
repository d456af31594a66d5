"""Per-group least-squares linear regressions, computed from moments aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    ln,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from starledger.functions.numbers import ColumnOrName, column, ratio
from starledger.model import ORDERS, PRODUCTION, PRODUCTS
from starledger.star import Source, Star

# Variances and estimates below these tolerances are treated as floating-point noise.
VARIANCE_EPSILON = 1e-12
EFFECT_EPSILON = 1e-9


def load_vs_on_time_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Regress on-time rate on capacity utilization per quarter and product family, over product-month observations."""
    star = Star.open(spark, source)
    key_cols = list(PRODUCTION.key)
    capacity = col("capacity_allocated_units")
    load = ratio(col("actual_good_units") + col("defect_units"), capacity)
    loads = (
        star[PRODUCTION]
        .where(capacity > 0)
        .select(*key_cols, load.alias("x"))
        .dropna()
        .dropDuplicates(key_cols)
    )
    on_time_rates = (
        star[ORDERS]
        .where(col("on_time_flag").isin(0, 1))
        .groupBy(col("order_date_key").alias("month_key"), "product_key")
        .agg(avg("on_time_flag").alias("y"))
    )
    points = star.label(loads.join(on_time_rates, key_cols), "quarter_seq").join(
        star[PRODUCTS], "product_key"
    )
    fits = fit_linear_regressions(
        points,
        ["quarter_seq", "product_family"],
        varies=lambda name: F.min(name) < F.max(name),
    )
    return fits.select(
        "quarter_seq",
        "product_family",
        "observations",
        _snap_to_zero("mean_x").alias("mean_load"),
        _snap_to_zero("mean_y").alias("mean_on_time"),
        *[
            _snap_to_zero(name).alias(name)
            for name in ("slope", "intercept", "correlation")
        ],
    )


def price_response_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the elasticity of order quantity to the share of list price paid, per product family and channel."""
    star = Star.open(spark, source)
    orders = star[ORDERS].where("ordered_qty > 0 AND net_sales > 0")
    enriched = star.label(orders, "channel_name", "product_family", "list_price").where(
        col("list_price") > 0
    )
    list_amount = col("ordered_qty") * col("list_price").cast("double")
    points = enriched.withColumns(
        {"x": ln(ratio("net_sales", list_amount)), "y": ln("ordered_qty")}
    )
    fits = fit_linear_regressions(
        points,
        ["product_family", "channel_name"],
        varies=lambda name: var_pop(name) >= VARIANCE_EPSILON,
    )
    return fits.select(
        "product_family",
        "channel_name",
        "observations",
        _snap_to_zero("slope").alias("elasticity"),
        _snap_to_zero("intercept").alias("intercept"),
        _snap_to_zero(col("correlation") ** 2).alias("r_squared"),
    )


def fit_linear_regressions(
    points: DataFrame, group_cols: Sequence[str], varies: Callable[[str], Column]
) -> DataFrame:
    """Regress `y` on `x` and compute their correlation in each group.

    `varies` builds an aggregate predicate that tests whether a column is non-constant. Slope and intercept are null
    unless it holds for `x`; correlation is null unless it holds for both `x` and `y`.
    """
    slope = when(varies("x"), try_divide(covar_pop("x", "y"), var_pop("x")))
    return points.groupBy(*group_cols).agg(
        count("*").alias("observations"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        slope.alias("slope"),
        (avg("y") - slope * avg("x")).alias("intercept"),
        when(varies("y"), slope * sqrt(try_divide(var_pop("x"), var_pop("y")))).alias(
            "correlation"
        ),
    )


def _snap_to_zero(value: ColumnOrName) -> Column:
    return when(F.abs(value) <= EFFECT_EPSILON, 0.0).otherwise(column(value))
