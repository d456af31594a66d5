"""Build the date dimension for historical data that doesn't have one yet."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from starledger.operators.calendar import build_covering_calendar
from starledger.star import Source, Star

FIRST_MONTH = datetime.date(1994, 11, 1)


def month_calendar(
    spark: SparkSession,
    source: Source,
    start: datetime.date = FIRST_MONTH,
    table: str = "orders",
    day: str = "o_orderdate",
) -> DataFrame:
    """Return one row per month from `start` through the latest order month, with its order count.

    Business quarters are numbered from `start`.
    """
    return build_covering_calendar(
        Star.open(spark, source).as_stored(table), day, start, count_as="order_count"
    )
