"""Simulate the effect of longer supplier payment terms on the daily cash balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    last_day,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from starledger.functions.labels import THRESHOLDS
from starledger.functions.numbers import money, clip_negative, or_zero
from starledger.model import CALENDAR, LEDGER
from starledger.operators.joins import union_by_name
from starledger.operators.ordering import running_sum
from starledger.star import Source, Star

DELAY_DAYS = (0, 15, 30)


def purchase_deferral_scenarios(
    spark: SparkSession,
    source: Source,
    category: str = "components",
    delays: Sequence[int] = DELAY_DAYS,
    cash_floor: int = THRESHOLDS.cash_floor,
) -> DataFrame:
    """Compute each quarter's minimum cash and funding gap with one category's outflows deferred by each delay in days.

    Entries are deduplicated and booked on their transaction date, and every calendar day has a balance.
    `deferred_amount` is the unpaid purchases at quarter end, so closing cash minus it is the same for every delay.
    The ledger is aggregated by day before being exploded by delay, so additional delays are cheap.
    """
    star = Star.open(spark, source)
    amount = col("signed_amount")
    day = col("transaction_date")
    is_purchase = (col("flow_category").eqNullSafe(category) & (amount < 0)).alias(
        "is_purchase"
    )
    entries = (
        star[LEDGER]
        .select(*LEDGER.key, day, amount, is_purchase)
        .where(day.isNotNull() & amount.isNotNull())
    )
    daily = (
        entries.distinct()
        .groupBy(day, "is_purchase")
        .agg(F.sum(amount).alias("signed_amount"))
    )

    delay_days = explode(lit(sorted(set(delays))).cast("array<int>"))
    paid_on = when(col("is_purchase"), date_add(day, "delay_days")).otherwise(day)
    events = [
        struct(date.alias("day"), lit(paid).alias("pays"))
        for date, paid in ((day, False), (paid_on, True))
    ]
    movements = daily.withColumn("delay_days", delay_days).select(
        "delay_days", amount, inline(array(*events))
    )
    calendar_day = explode(sequence("month_start", last_day("month_start"))).alias(
        "day"
    )
    calendar = (
        star[CALENDAR]
        .select("quarter_seq", calendar_day)
        .withColumn("delay_days", delay_days)
    )

    window = Window.partitionBy("delay_days").orderBy("day")
    cash = col("cash")
    balances = (
        union_by_name([movements, calendar])
        .groupBy("delay_days", "day")
        .agg(
            F.max("quarter_seq").alias("quarter_seq"),
            or_zero(F.sum(when(col("pays"), amount))).alias("paid"),
            or_zero(F.sum(when(~col("pays"), amount))).alias("booked"),
        )
        .withColumns(
            {
                "cash": money(running_sum("paid", window)),
                "undelayed": money(running_sum("booked", window)),
            }
        )
    )
    return (
        balances.where(isnotnull("quarter_seq"))
        .groupBy("delay_days", "quarter_seq")
        .agg(
            max_by(cash, "day").alias("closing_cash"),
            money(max_by(cash - col("undelayed"), "day")).alias("deferred_amount"),
            F.min(cash).alias("lowest_cash"),
            min_by("day", struct(cash, "day")).alias("lowest_date"),
            count_if(cash < cash_floor).cast("int").alias("days_below_floor"),
            money(clip_negative(cash_floor - F.min(cash))).alias("funding_gap"),
        )
    )
