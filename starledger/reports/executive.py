"""Executive summary reports: KPI cards, monthly trend and headline findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, row_number, struct, when

from starledger.functions.numbers import money, or_zero, ratio
from starledger.functions.periods import MONTHS_PER_QUARTER
from starledger.model import CHANNELS, ORDERS, PRODUCTS, REGIONS, Table
from starledger.operators.joins import join_totals_to_spine, merge_by_key
from starledger.reports.kpis import (
    PRODUCTION_TOTALS,
    MART_TOTALS,
    SALES_TOTALS,
    aggregate_quarterly_kpis,
    mart_ratio,
    mart_sales_kpis,
    build_monthly_mart,
)
from starledger.reports.totals import (
    OrderSummary,
    aggregates,
    closing_cash,
    monthly_capacity_utilization,
    monthly_totals,
    sum_by_quarter,
    summarise_orders,
)
from starledger.sources.tables import write_json_document
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

FOCUS_QUARTER = 13


def executive_cards(
    spark: SparkSession, source: Source, focus_quarter: int = FOCUS_QUARTER
) -> DataFrame:
    """Return the executive KPI cards as a single row.

    Includes sales, margin and service levels across all orders, capacity utilization in `focus_quarter`, and the
    lowest and final quarter-end cash balances.
    """
    star = Star.open(spark, source)
    sales_df = star[ORDERS].agg(*aggregates(ORDERS, *SALES_TOTALS, "stored_profit"))
    sales_cards_df = sales_df.select(
        or_zero("net_sales").alias("total_sales"),
        ratio(or_zero("stored_profit"), "net_sales").alias("gross_margin"),
        ratio(or_zero("shipped_qty"), "ordered_qty").alias("fill_rate"),
        ratio(or_zero("on_time_lines"), "order_lines").alias("on_time_order_rate"),
    )
    monthly_df = monthly_totals(star, *PRODUCTION_TOTALS, "net_cashflow").withColumn(
        "loads", monthly_capacity_utilization()
    )
    quarterly_df = sum_by_quarter(monthly_df, "loads", "net_cashflow").select(
        "*", closing_cash("quarter_seq")
    )
    focus_utilization_sum = F.max(
        when(col("quarter_seq") == focus_quarter, col("loads"))
    )
    quarter_cards_df = quarterly_df.agg(
        ratio(focus_utilization_sum, lit(MONTHS_PER_QUARTER)).alias(
            "focus_capacity_utilization"
        ),
        F.min("closing_cash").alias("lowest_quarter_cash"),
        max_by("closing_cash", "quarter_seq").alias("final_cash"),
    )
    return merge_by_key([], [sales_cards_df, quarter_cards_df])


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales, profit, service levels, capacity utilization and closing cash, numbered chronologically."""
    return build_monthly_mart(
        monthly_totals(Star.open(spark, source), *MART_TOTALS)
    ).select(
        "month_label",
        row_number().over(Window.orderBy("date_key")).alias("position"),
        "net_sales",
        "gross_profit",
        "fill_rate",
        "on_time_order_rate",
        "capacity_utilization",
        "closing_cash",
    )


def headline_findings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the headline findings as a JSON object and return them as a single-row DataFrame."""
    star = Star.open(spark, source)
    findings_df = checkpointed(
        findings(star, summarise_orders(star, *aggregates(ORDERS, *SALES_TOTALS)))
    )
    write_json_document(
        findings_df, f"{output_folder(spark, 'findings', output)}/findings.json"
    )
    return findings_df


def findings(
    star: Star, order_summary: OrderSummary, product_family: str = "L"
) -> DataFrame:
    """Return the headline findings as a single row, restricted to months in the calendar dimension.

    Includes overall sales KPIs, sales concentration, KPIs for the last two quarters and the lowest quarter-end cash.
    """
    sales_df = order_summary.months.select("date_key", *SALES_TOTALS)
    monthly_df = join_totals_to_spine(
        monthly_totals(star, *PRODUCTION_TOTALS, "net_cashflow"), ["date_key"], sales_df
    )
    recency_rank = row_number().over(Window.orderBy(col("quarter_seq").desc()))
    quarterly_df = aggregate_quarterly_kpis(
        monthly_df, *SALES_TOTALS, "net_cashflow"
    ).withColumn("age", recency_rank)
    is_latest = col("age") == 1
    is_prior = col("age") == 2
    quarter_aggs = {
        "prior_fill_rate": F.max(when(is_prior, col("fill_rate"))),
        "latest_fill_rate": F.max(when(is_latest, col("fill_rate"))),
        "prior_capacity_utilization": F.max(
            when(is_prior, col("capacity_utilization"))
        ),
        "latest_capacity_utilization": F.max(
            when(is_latest, col("capacity_utilization"))
        ),
        "minimum_quarter_closing_cash": F.min("closing_cash"),
        "minimum_cash_quarter": min_by(
            "business_quarter", struct("closing_cash", "quarter_seq")
        ),
        "latest_sales_growth": F.max(when(is_latest, col("sales_qoq_growth"))),
    }
    overall_df = quarterly_df.agg(
        *[F.sum(name).alias(name) for name in SALES_TOTALS],
        *[expr.alias(name) for name, expr in quarter_aggs.items()],
    ).withColumns({"total_sales": money("net_sales"), **mart_sales_kpis()})

    markets_df = order_summary.markets.where("in_dim_date")
    family_sales_df = (
        order_summary.products.where("in_dim_date")
        .join(
            star[PRODUCTS].where(col("product_family") == product_family),
            "product_key",
            "left_semi",
        )
        .agg(F.sum("net_sales").alias("family_sales"))
    )
    top_channel_df = _get_top_seller(star, markets_df, CHANNELS, "channel_name").toDF(
        "top_channel", "channel_sales"
    )
    top_region_df = _get_top_seller(star, markets_df, REGIONS, "region_name").toDF(
        "top_region", "region_sales"
    )
    return merge_by_key(
        [], [overall_df, family_sales_df, top_channel_df, top_region_df]
    ).select(
        "total_sales",
        "gross_margin",
        "fill_rate",
        "on_time_order_rate",
        "top_channel",
        mart_ratio("channel_sales", "total_sales").alias("top_channel_share"),
        "top_region",
        mart_ratio("region_sales", "total_sales").alias("top_region_share"),
        mart_ratio("family_sales", "total_sales").alias(
            f"{product_family.lower()}_family_share"
        ),
        *quarter_aggs,
    )


def _get_top_seller(
    star: Star, markets_df: DataFrame, dimension: Table, name_col: str
) -> DataFrame:
    """Return the name and net sales of the top-selling dimension member, breaking ties by lowest key."""
    sales_df = markets_df.groupBy(*dimension.key).agg(
        F.sum("net_sales").alias("net_sales")
    )
    members_df = join_totals_to_spine(star[dimension], dimension.key, sales_df)
    return members_df.agg(
        min_by(name_col, struct(-col("net_sales"), *dimension.key)), F.max("net_sales")
    )
