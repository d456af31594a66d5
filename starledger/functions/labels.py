"""Business labels: risk bands, statuses, recommended actions and code lookups."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from starledger.functions.numbers import ColumnOrName, column
from starledger.model import UNMAPPED


@dataclass(frozen=True)
class Thresholds:
    """Label thresholds. Cash is in currency units, cover is in days of supply, and load is a fraction of capacity."""

    critical_cash: int = 100_000
    cash_floor: int = 300_000
    low_cover: int = 8
    watch_cover: int = 15
    high_cover: int = 45
    watch_load: float = 0.80
    high_load: float = 0.90
    service_target: float = 0.92


THRESHOLDS = Thresholds()


def cash_risk_band(
    balance: ColumnOrName, thresholds: Thresholds = THRESHOLDS
) -> Column:
    return (
        when(column(balance) < thresholds.critical_cash, "Critical")
        .when(column(balance) < thresholds.cash_floor, "Watch")
        .otherwise("Stable")
    )


def pressure_band(
    demand: ColumnOrName,
    load: ColumnOrName,
    days_of_supply: ColumnOrName,
    thresholds: Thresholds = THRESHOLDS,
) -> Column:
    load = column(load)
    days_of_supply = column(days_of_supply)
    return (
        when(column(demand) == 0, "No commercial demand")
        .when(
            (load >= thresholds.high_load) | (days_of_supply < thresholds.low_cover),
            "High pressure",
        )
        .when(
            (load >= thresholds.watch_load) | (days_of_supply < thresholds.watch_cover),
            "Watch",
        )
        .otherwise("Normal")
    )


def stock_status(
    stockout_qty: ColumnOrName,
    days_of_supply: ColumnOrName,
    allow_low: Column,
    thresholds: Thresholds = THRESHOLDS,
) -> Column:
    """Classify stock as Stockout, High, Low or Healthy. Low is only assigned where `allow_low` is true."""
    return (
        when(column(stockout_qty) > 0, "Stockout")
        .when(column(days_of_supply) > thresholds.high_cover, "High")
        .when(allow_low & (column(days_of_supply) < thresholds.low_cover), "Low")
        .otherwise("Healthy")
    )


def stock_action(
    status: ColumnOrName, load: ColumnOrName, thresholds: Thresholds = THRESHOLDS
) -> Column:
    return (
        when(column(status) == "Stockout", "Replenish")
        .when(column(load) >= thresholds.high_load, "Add capacity")
        .when(column(status) == "High", "Reduce stock")
        .otherwise("Keep plan")
    )


def order_status(shipped: ColumnOrName, ordered: ColumnOrName) -> Column:
    shipped = column(shipped)
    return (
        when(shipped == column(ordered), "Completed")
        .when(shipped == 0, "Backorder")
        .otherwise("Partial")
    )


def flow_direction(signed_amount: ColumnOrName) -> Column:
    return when(column(signed_amount) > 0, "Inflow").otherwise("Outflow")


def pass_or_fail(passed: Column) -> Column:
    """Return PASS or FAIL for a check condition. A null condition counts as FAIL."""
    return when(passed, "PASS").otherwise("FAIL")


def fill_unmapped(label: ColumnOrName) -> Column:
    return coalesce(column(label), lit(UNMAPPED))


def map_code(code: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `code` in a small mapping, returning null if it is not found."""
    map_args = [lit(item) for pair in mapping.items() for item in pair]
    return (
        try_element_at(create_map(*map_args), column(code)) if map_args else lit(None)
    )
