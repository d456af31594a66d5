"""Refresh the table behind each sheet of the analysts' workbook."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starledger.concurrency import run_concurrently
from starledger.functions.labels import THRESHOLDS
from starledger.model import CONTROLS, INVENTORY, ORDERS, PRODUCTION, STAR_TABLES
from starledger.plans.scenarios import (
    ADDED_CAPACITY,
    SCENARIOS,
    STOCK_RATE,
    scenario_projection,
)
from starledger.quality.acceptance import workbook_checks
from starledger.quality.constraints import INVENTORY_BALANCE_DIFF
from starledger.reports.cash import cash_by_quarter, cash_use_summary
from starledger.reports.details import with_dimension_labels
from starledger.reports.executive import FOCUS_QUARTER, executive_cards, monthly_trend
from starledger.reports.markets import channel_summary, region_summary
from starledger.reports.products import sku_summary
from starledger.reports.supply import inventory_alerts
from starledger.sources.tables import store_table
from starledger.sources.workspace import output_folder
from starledger.star import Source, Star


def workbook_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    focus_quarter: int = FOCUS_QUARTER,
    scenario: str = "Base",
    added_capacity: int = ADDED_CAPACITY,
    cash_floor: int = THRESHOLDS.cash_floor,
    stock_rate: Decimal = STOCK_RATE,
) -> DataFrame:
    """Write one table per sheet, and return the executive sheet's monthly trend as written.

    `focus_quarter` applies to the executive cards and the stock alerts. The scenario is evaluated using
    `added_capacity` (extra monthly capacity), `cash_floor` and `stock_rate` (share of extra sales tied up in stock).
    """
    selected_scenarios = [
        candidate for candidate in SCENARIOS if candidate.name == scenario
    ]
    if not selected_scenarios:
        raise ValueError(
            f"Unknown scenario {scenario}; choose from {', '.join(candidate.name for candidate in SCENARIOS)}"
        )
    # Open each table once to pin its file listing, so all sheets read the same snapshot.
    source_star = Star.open(spark, source)
    star = Star(
        spark, **{table.name: source_star[table] for table in (*STAR_TABLES, CONTROLS)}
    )
    sheet_builders = {
        "monthly_trend": lambda: monthly_trend(spark, star),
        "order_details": lambda: with_dimension_labels(star, ORDERS),
        "stock_details": lambda: with_dimension_labels(star, INVENTORY).withColumn(
            "balance_diff", expr(INVENTORY_BALANCE_DIFF)
        ),
        "production_details": lambda: with_dimension_labels(star, PRODUCTION),
        "checks": lambda: workbook_checks(spark, star),
        "stock_alerts": lambda: inventory_alerts(spark, star).where(
            col("quarter_seq") == focus_quarter
        ),
        "executive_cards": lambda: executive_cards(spark, star, focus_quarter),
        "scenario_results": lambda: scenario_projection(
            spark, star, selected_scenarios, added_capacity, cash_floor, stock_rate
        ),
        "sku_summary": lambda: sku_summary(spark, star),
        "channel_summary": lambda: channel_summary(spark, star),
        "region_summary": lambda: region_summary(spark, star),
        "cash_by_quarter": lambda: cash_by_quarter(spark, star),
        "cash_uses": lambda: cash_use_summary(spark, star),
    }
    folder = output_folder(spark, "workbook", output)

    def write_sheet(name: str, build_sheet: Callable[[], DataFrame]) -> DataFrame:
        return store_table(build_sheet(), folder, name)

    sheet_dfs = dict(
        zip(
            sheet_builders,
            run_concurrently(
                spark, [partial(write_sheet, *item) for item in sheet_builders.items()]
            ),
        )
    )
    return sheet_dfs["monthly_trend"]
