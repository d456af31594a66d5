"""What-if scenarios that apply volume, price and unit cost changes to quarterly actuals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from starledger.functions.labels import THRESHOLDS
from starledger.functions.numbers import ColumnOrName, column, money, or_zero
from starledger.functions.periods import MONTHS_PER_QUARTER
from starledger.model import ORDERS, PRODUCTION, PRODUCTS
from starledger.operators.joins import join_totals_to_spine
from starledger.reports.kpis import mart_ratio
from starledger.reports.totals import aggregates, closing_cash, quarterly_totals
from starledger.star import Source, Star


@dataclass(frozen=True)
class Scenario:
    """Relative changes with up to four decimal places, where 0.10 means a 10% increase."""

    name: str
    volume: Decimal
    price: Decimal
    unit_cost: Decimal


# Standard planning scenarios: name, followed by the changes in volume, price and unit cost.
SCENARIOS = (
    Scenario("Base", Decimal("0.10"), Decimal("0"), Decimal("-0.01")),
    Scenario("Growth", Decimal("0.25"), Decimal("-0.02"), Decimal("0.01")),
    Scenario("Stress", Decimal("-0.10"), Decimal("-0.04"), Decimal("0.04")),
)
# Additional monthly capacity available, and the share of incremental sales tied up in inventory.
ADDED_CAPACITY = 120
STOCK_RATE = Decimal("0.22")


def scenario_projection(
    spark: SparkSession,
    source: Source,
    scenarios: Sequence[Scenario] = SCENARIOS,
    added_capacity: int = ADDED_CAPACITY,
    cash_floor: int = THRESHOLDS.cash_floor,
    stock_rate: Decimal = STOCK_RATE,
) -> DataFrame:
    """Project each quarter with sales under every scenario, with verdicts for sales, margin, capacity and cash.

    The baseline margin matches the quarterly mart (four decimal places), so results reconcile with the published one.
    """
    totals = quarterly_totals(
        Star.open(spark, source),
        "net_sales",
        "cogs",
        "ordered_qty",
        "capacity_units",
        "net_cashflow",
    )
    profit = col("net_sales") - col("cogs")
    baseline = {
        "base_sales": col("net_sales"),
        "base_units": col("ordered_qty"),
        "base_margin": mart_ratio(profit, "net_sales"),
        "base_profit": money(profit),
        "base_cash": closing_cash("quarter_seq"),
    }
    quarters = totals.withColumns(baseline).where(col("net_sales") > 0)

    sales = (col("base_sales") * col("sales_factor")).cast("double")
    units = (col("base_units") * col("volume_factor")).cast("double")
    cost_ratio = col("cost_factor").cast("double") / col("sales_factor").cast("double")
    margin = col("base_margin") + (1 - col("base_margin")) * (1 - cost_ratio)
    cash = (
        col("base_cash")
        + (sales * margin - col("base_profit"))
        - (sales - col("base_sales")) * stock_rate
    )
    metrics = {
        "sales": sales,
        "units": units,
        "margin": margin,
        "profit": sales * margin,
        "monthly_demand": units / MONTHS_PER_QUARTER,
        "monthly_capacity": col("capacity_units") / MONTHS_PER_QUARTER + added_capacity,
        "closing_cash": cash,
        "cash_headroom": cash - cash_floor,
    }
    verdicts = {
        "sales_verdict": _evaluate_target(
            "sales", "base_sales", "Growing", "Shrinking"
        ),
        "units_verdict": _evaluate_target(
            "units", "base_units", "Growing", "Shrinking"
        ),
        "margin_verdict": _evaluate_target(
            "margin", "base_margin", "Improving", "Pressured"
        ),
        "profit_verdict": _evaluate_target(
            "profit", "base_profit", "Growing", "Falling"
        ),
        "demand_verdict": _evaluate_target(
            "monthly_capacity", "monthly_demand", "Covered", "Gap"
        ),
        "capacity_verdict": _evaluate_target(
            "monthly_capacity", "monthly_demand", "Sufficient", "Insufficient"
        ),
        "cash_verdict": _evaluate_target(
            "closing_cash", lit(cash_floor), "Above floor", "Below floor"
        ),
        "headroom_verdict": _evaluate_target(
            "closing_cash", lit(cash_floor), "Safe", "Alert"
        ),
    }
    projected = (
        _apply_scenarios(quarters, scenarios).withColumns(metrics).withColumns(verdicts)
    )
    return projected.select("quarter_seq", "scenario", *baseline, *metrics, *verdicts)


def sku_scenario_grid(
    spark: SparkSession,
    source: Source,
    scenarios: Sequence[Scenario] = SCENARIOS,
    stock_rate: Decimal = STOCK_RATE,
) -> DataFrame:
    """Run every scenario for each SKU and quarter to find products whose profit falls or demand exceeds capacity."""
    star = Star.open(spark, source)
    grain = ["quarter_seq", "product_key"]
    orders, capacity = (
        star.label(star[fact], "quarter_seq")
        .groupBy(*grain)
        .agg(*aggregates(fact, "net_sales", "cogs", "ordered_qty", "capacity_units"))
        for fact in (ORDERS, PRODUCTION)
    )
    baselines = join_totals_to_spine(
        orders.where(col("net_sales") > 0), grain, capacity
    ).join(star[PRODUCTS], "product_key")

    # A precision of 20 leaves enough headroom for the multiplications below to stay exact until rounding.
    base_sales, base_cost = (
        or_zero(name).cast("decimal(20,2)") for name in ("net_sales", "cogs")
    )
    sales = base_sales * col("sales_factor")
    units = or_zero("ordered_qty") * col("volume_factor")
    profit = sales - base_cost * col("cost_factor")
    profit_delta = profit - (base_sales - base_cost)
    return _apply_scenarios(baselines, scenarios).select(
        "quarter_seq",
        "sku",
        "scenario",
        money(sales).alias("sales"),
        money(units).alias("units"),
        money(profit).alias("profit"),
        money(profit_delta - (sales - base_sales) * stock_rate).alias("cash_effect"),
        when(profit_delta >= 0, "Growing").otherwise("Falling").alias("profit_verdict"),
        when(units <= col("capacity_units"), "Covered")
        .otherwise("Gap")
        .alias("demand_verdict"),
    )


def _apply_scenarios(baselines: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Explode each baseline into one row per scenario, adding its volume, sales and cost factors."""

    def build_factor_struct(scenario: Scenario) -> Column:
        volume_factor = 1 + scenario.volume
        factors = {
            "volume_factor": volume_factor,
            "sales_factor": volume_factor * (1 + scenario.price),
            "cost_factor": volume_factor * (1 + scenario.unit_cost),
        }
        factor_cols = [
            lit(factor).cast("decimal(12,8)").alias(name)
            for name, factor in factors.items()
        ]
        return struct(lit(scenario.name).alias("scenario"), *factor_cols)

    return baselines.select("*", inline(array(*map(build_factor_struct, scenarios))))


def _evaluate_target(
    metric: ColumnOrName, target: ColumnOrName, met_label: str, missed_label: str
) -> Column:
    """Label whether a metric meets its target, with a tolerance so floating-point error cannot fail a tie."""
    target = column(target).cast("double")
    return when(column(metric) >= target - 1e-13 * F.abs(target), met_label).otherwise(
        missed_label
    )
