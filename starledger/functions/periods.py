"""Helpers for month keys (year * 100 + month), business quarters and step functions over periods."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, month, when, year

from starledger.functions.numbers import ColumnOrName, column

MONTHS_PER_QUARTER = 3
# Stock cover calculations assume a fixed month length.
DAYS_PER_MONTH = 30


def month_key(date: ColumnOrName) -> Column:
    return (year(date) * 100 + month(date)).cast("bigint")


def month_index(key: ColumnOrName) -> Column:
    """Convert a month key to a sequential month number that is contiguous across year boundaries."""
    return floor(column(key) / 100) * 12 + column(key) % 100 - 1


def business_quarter(key: ColumnOrName, start_key: ColumnOrName) -> Column:
    """Return the 1-based business quarter of a month key, counting three-month periods from `start_key`."""
    return (
        floor((month_index(key) - month_index(start_key)) / MONTHS_PER_QUARTER) + 1
    ).cast("int")


def step_value(period: ColumnOrName, steps: Mapping[int, int]) -> Column:
    """Return the value in effect for a period. `steps` maps each step's start period to its value."""
    steps_desc = sorted(steps.items(), reverse=True)
    return coalesce(
        *[
            when(column(period) >= start_period, value)
            for start_period, value in steps_desc
        ]
    )
