"""Monthly and quarterly management KPIs, as on-demand views and materialized marts.

The definitions differ intentionally. The views use the stored profit, exclude orders with a null on-time flag from
the on-time rate and don't round. The marts recompute profit from sales and cost, count those orders as late and
round ratios.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, greatest, lag, lit, when

from starledger.functions.labels import THRESHOLDS, Thresholds, cash_risk_band
from starledger.functions.numbers import (
    ColumnOrName,
    growth,
    money,
    or_zero,
    ratio,
    rounded_ratio,
)
from starledger.functions.periods import MONTHS_PER_QUARTER
from starledger.operators.joins import join_totals_to_spine
from starledger.operators.ordering import exclusive_running_sum
from starledger.reports.totals import (
    closing_cash,
    ledger_totals,
    monthly_capacity_utilization,
    monthly_totals,
    quarterly_totals,
    sum_by_quarter,
)
from starledger.sources.tables import store_table
from starledger.sources.workspace import output_folder
from starledger.star import Source, Star

MONTHLY_MART = "mart_monthly_kpi"
QUARTERLY_MART = "mart_quarterly_kpi"

SALES_TOTALS = (
    "order_lines",
    "net_sales",
    "cogs",
    "ordered_qty",
    "shipped_qty",
    "on_time_lines",
)
PRODUCTION_TOTALS = ("good_units", "defect_units", "capacity_units")
CASH_TOTALS = ("cash_inflow", "cash_outflow", "net_cashflow")
MART_TOTALS = (
    *SALES_TOTALS,
    *PRODUCTION_TOTALS,
    "ending_inventory_value",
    *CASH_TOTALS,
)

_MART_SALES_COLUMNS = (
    "gross_profit",
    "gross_margin",
    "ordered_qty",
    "shipped_qty",
    "fill_rate",
    "on_time_order_rate",
)
_VIEW_SALES_TOTALS = (
    "net_sales",
    "stored_profit",
    "ordered_qty",
    "shipped_qty",
    "on_time_lines",
    "flagged_lines",
)
_VIEW_OTHER_TOTALS = (
    "produced_units",
    "capacity_units",
    "ending_inventory_value",
    "ending_inventory_qty",
    "stockout_qty",
    "warehouse_capacity_qty",
    *CASH_TOTALS,
)


def management_kpi_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, service level, production, inventory and cash KPIs for every month."""
    monthly_df = monthly_totals(
        Star.open(spark, source), *_VIEW_SALES_TOTALS, *_VIEW_OTHER_TOTALS
    )
    return monthly_df.withColumns(view_kpis()).select(
        "date_key",
        "month_start",
        "month_label",
        "quarter_seq",
        "business_quarter",
        "net_sales",
        "gross_profit",
        "ordered_qty",
        "shipped_qty",
        "on_time_order_rate",
        *_VIEW_OTHER_TOTALS,
        "gross_margin",
        "fill_rate",
        "capacity_utilization",
        or_zero(ratio("ending_inventory_qty", "warehouse_capacity_qty")).alias(
            "warehouse_utilization"
        ),
        "closing_cash",
    )


def quarterly_trend(
    spark: SparkSession, source: Source, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return quarterly sales growth, margin and service levels, with closing cash and its risk band."""
    star = Star.open(spark, source)
    quarterly_df = join_totals_to_spine(
        quarterly_totals(star, *_VIEW_SALES_TOTALS),
        ["quarter_seq"],
        ledger_totals(star, "net_cashflow"),
    )
    return quarterly_df.select(
        "quarter_seq",
        "business_quarter",
        "net_sales",
        ratio("stored_profit", "net_sales").alias("gross_margin"),
        ratio("shipped_qty", "ordered_qty").alias("fill_rate"),
        or_zero(ratio("on_time_lines", "flagged_lines")).alias("on_time_order_rate"),
        growth("net_sales", lag("net_sales").over(Window.orderBy("quarter_seq"))).alias(
            "sales_qoq_growth"
        ),
        "net_cashflow",
        closing_cash("quarter_seq"),
    ).withColumn("cash_risk_band", cash_risk_band("closing_cash", thresholds))


def mart_monthly_kpi(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild, write and return the monthly KPI mart."""
    monthly_df = monthly_totals(Star.open(spark, source), *MART_TOTALS)
    return store_table(
        build_monthly_mart(monthly_df),
        output_folder(spark, "marts", output),
        MONTHLY_MART,
    )


def mart_quarterly_kpi(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild, write and return the quarterly KPI mart, including growth, inventory turnover and cash roll-forward."""
    monthly_df = monthly_totals(Star.open(spark, source), *MART_TOTALS)
    return store_table(
        build_quarterly_mart(monthly_df),
        output_folder(spark, "marts", output),
        QUARTERLY_MART,
    )


def build_monthly_mart(months: DataFrame) -> DataFrame:
    """Build the monthly mart from the monthly `MART_TOTALS`."""
    return months.withColumns(mart_kpis()).select(
        "date_key",
        "month_label",
        "quarter_seq",
        "business_quarter",
        "net_sales",
        *_MART_SALES_COLUMNS,
        "ending_inventory_value",
        "capacity_utilization",
        "net_cashflow",
        "closing_cash",
    )


def build_quarterly_mart(months: DataFrame) -> DataFrame:
    """Build the quarterly mart from the monthly `MART_TOTALS`."""
    inventory_value_sum = col("ending_inventory_value")
    # COGS / max(1, average inventory value), with both terms multiplied by 3 to avoid rounding the average.
    turnover = mart_ratio(
        col("cogs") * MONTHS_PER_QUARTER,
        greatest(inventory_value_sum, lit(MONTHS_PER_QUARTER)),
        2,
    )
    return aggregate_quarterly_kpis(months, *MART_TOTALS).select(
        "quarter_seq",
        "business_quarter",
        "net_sales",
        "sales_qoq_growth",
        *_MART_SALES_COLUMNS,
        money(inventory_value_sum / MONTHS_PER_QUARTER).alias("avg_inventory_value"),
        when(col("net_sales") == 0, 0.0)
        .otherwise(turnover)
        .alias("inventory_turnover"),
        "capacity_utilization",
        money(
            exclusive_running_sum("net_cashflow", Window.orderBy("quarter_seq"))
        ).alias("opening_cash"),
        "cash_inflow",
        "cash_outflow",
        money(col("cash_inflow") - col("cash_outflow")).alias("net_cashflow"),
        "closing_cash",
    )


def aggregate_quarterly_kpis(months: DataFrame, *measures: str) -> DataFrame:
    """Sum `measures` by quarter and add the mart's sales KPIs, growth, capacity utilization and closing cash."""
    prev_sales = lag("net_sales").over(Window.orderBy("quarter_seq"))
    return sum_by_quarter(
        months.withColumn("loads", monthly_capacity_utilization()), *measures, "loads"
    ).withColumns(
        {
            **mart_sales_kpis(),
            "sales_qoq_growth": mart_ratio(col("net_sales") - prev_sales, prev_sales),
            "capacity_utilization": mart_ratio("loads", lit(MONTHS_PER_QUARTER)),
            "closing_cash": closing_cash("quarter_seq"),
        }
    )


def view_kpis() -> dict[str, Column]:
    """Return the management view's KPI expressions over monthly totals."""
    return {
        "gross_profit": col("stored_profit"),
        "gross_margin": or_zero(ratio("stored_profit", "net_sales")),
        "fill_rate": or_zero(ratio("shipped_qty", "ordered_qty")),
        "on_time_order_rate": or_zero(ratio("on_time_lines", "flagged_lines")),
        "capacity_utilization": or_zero(ratio("produced_units", "capacity_units")),
        "closing_cash": closing_cash("date_key"),
    }


def mart_kpis() -> dict[str, Column]:
    """Return the same KPIs as `view_kpis`, using the monthly mart's definitions."""
    return {
        **mart_sales_kpis(),
        "capacity_utilization": monthly_capacity_utilization().cast("double"),
        "closing_cash": closing_cash("date_key"),
    }


def mart_sales_kpis() -> dict[str, Column]:
    """Return profit, margin and service level expressions over `SALES_TOTALS` at any time grain."""
    gross_profit = col("net_sales") - col("cogs")
    return {
        "gross_profit": money(gross_profit),
        "gross_margin": mart_ratio(gross_profit, "net_sales"),
        "fill_rate": mart_ratio("shipped_qty", "ordered_qty"),
        "on_time_order_rate": mart_ratio("on_time_lines", "order_lines"),
    }


def mart_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 4
) -> Column:
    return rounded_ratio(numerator, denominator, scale).cast("double")
