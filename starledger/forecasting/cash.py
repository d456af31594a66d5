"""Thirteen-week cash flow forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    last_day,
    lit,
    sequence,
    when,
)

from starledger.forecasting.seasonal import seasonal_forecast
from starledger.functions.labels import THRESHOLDS
from starledger.functions.numbers import money, or_zero
from starledger.model import CALENDAR, LEDGER
from starledger.operators.joins import join_totals_to_spine
from starledger.operators.ordering import running_sum
from starledger.sources.tables import store_table, write_table
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

HORIZON_WEEKS = 13
WEEKS_PER_YEAR = 365.25 / 7
HALF_LIFE_WEEKS = 104

# Treasury transfers are discretionary rather than operating cash flows, so they are not forecast.
TREASURY_CATEGORIES = ("treasury_funding", "treasury_sweep")


def cash_forecast_13_weeks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cash_floor: int = THRESHOLDS.cash_floor,
) -> DataFrame:
    """Forecast cash flow per operating category for the calendar's last thirteen weeks from earlier ledger entries.

    Each row also includes a baseline (the mean of the preceding thirteen weeks) and the actual flow. Writes the
    forecast and the projected weekly balance compared with the cash floor.
    """
    star = Star.open(spark, source)
    start_date = lit(
        star[CALENDAR]
        .agg(date_sub(last_day(F.max("month_start")), 7 * HORIZON_WEEKS - 1))
        .first()[0]
    )
    weekly_flows = checkpointed(
        star[LEDGER]
        .select("cashflow_id", "transaction_date", "flow_category", "signed_amount")
        .dropna(subset=["transaction_date", "signed_amount"])
        .distinct()
        .groupBy(
            "flow_category",
            floor(datediff("transaction_date", start_date) / 7)
            .cast("int")
            .alias("period"),
        )
        .agg(F.sum("signed_amount").alias("value"))
    )
    join_keys = ["flow_category", "period"]
    period = col("period")
    history = weekly_flows.where(
        (period < 0) & ~col("flow_category").isin(*TREASURY_CATEGORIES)
    )
    categories = history.groupBy("flow_category").agg(
        F.min(period).alias("first_period"),
        (
            or_zero(F.sum(when(period >= -HORIZON_WEEKS, col("value")))).cast("double")
            / HORIZON_WEEKS
        ).alias("baseline_flow"),
    )
    # After a category's first entry, a week with no entries means zero flow rather than missing data.
    spine = categories.select(
        "flow_category", explode(sequence("first_period", lit(-1))).alias("period")
    )
    forecasts = seasonal_forecast(
        join_totals_to_spine(spine, join_keys, history),
        "flow_category",
        HORIZON_WEEKS,
        WEEKS_PER_YEAR,
        HALF_LIFE_WEEKS,
        naive_periods=HORIZON_WEEKS,
    )
    result = join_totals_to_spine(
        forecasts.join(categories, "flow_category"), join_keys, weekly_flows
    ).select(
        "flow_category",
        (period + 1).alias("week_no"),
        date_add(start_date, period * 7).alias("week_start"),
        col("forecast").alias("forecast_flow"),
        "baseline_flow",
        money("value").alias("actual_flow"),
    )
    output_dir = output_folder(spark, "cash-forecast", output)
    stored = store_table(result, output_dir, "cash_forecast")
    opening_cash = weekly_flows.where(period < 0).agg(or_zero(F.sum("value"))).scalar()
    write_table(
        projected_balance(stored, opening_cash, cash_floor),
        output_dir,
        "projected_balance",
    )
    return stored


def projected_balance(
    forecasts: DataFrame, opening_cash: Column, cash_floor: int
) -> DataFrame:
    """Project each week's closing balance and its headroom above the cash floor, assuming no treasury transfers."""
    return (
        forecasts.groupBy("week_no", "week_start")
        .agg(F.sum("forecast_flow").alias("forecast_flow"))
        .withColumn(
            "projected_cash",
            running_sum("forecast_flow", Window.orderBy("week_no")) + opening_cash,
        )
        .withColumn("headroom", col("projected_cash") - cash_floor)
        .withColumn("below_floor", col("headroom") < 0)
    )
