"""Monthly demand forecast per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, row_number

from starledger.forecasting.seasonal import seasonal_forecast
from starledger.functions.numbers import ratio
from starledger.model import CALENDAR, INVENTORY, PRODUCTS
from starledger.sources.tables import store_table, write_json_document
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

HALF_LIFE_MONTHS = 12


def demand_forecast(
    spark: SparkSession, source: Source, output: str | None = None, months: int = 3
) -> DataFrame:
    """Forecast product demand for the calendar's last `months` months from the earlier ones.

    Covers every product with an inventory record in the month before the horizon. Each row also includes the naive
    forecast (that month's demand) and the actual demand, if known. Writes the forecast and the total absolute error
    of both the model and the naive forecast.
    """
    star = Star.open(spark, source)
    # The unpartitioned window and the broadcasts are safe because the calendar has only one row per month.
    period = months - row_number().over(Window.orderBy(col("date_key").desc()))
    periods = broadcast(
        star[CALENDAR].select(
            col("date_key").alias("month_key"), period.alias("period")
        )
    )
    demand = checkpointed(
        star[INVENTORY]
        .select("month_key", "product_key", col("demand_qty").alias("value"))
        .where(col("value") >= 0)
        .distinct()
        .join(periods, "month_key")
        .join(star[PRODUCTS], "product_key", "left_semi")
        .select("product_key", "period", "value")
    )
    forecasts = seasonal_forecast(
        demand.where("period < 0"), "product_key", months, 12, HALF_LIFE_MONTHS
    )
    naive_forecasts = demand.where("period = -1").select(
        "product_key", col("value").alias("naive_qty")
    )
    result = (
        forecasts.join(naive_forecasts, "product_key")
        .join(demand.where("period >= 0"), ["product_key", "period"], "left")
        .join(periods, "period")
        .select("product_key", "month_key", "forecast", "naive_qty", "value")
        .withColumnsRenamed({"forecast": "forecast_qty", "value": "actual_qty"})
    )
    output_dir = output_folder(spark, "demand-forecast", output)
    stored = store_table(result, output_dir, "demand_forecast")
    write_json_document(compute_forecast_errors(stored), f"{output_dir}/errors.json")
    return stored


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the model and naive forecasts, over rows that have actuals."""
    actual = col("actual_qty")
    return forecasts.agg(
        count(actual).alias("rows_with_actuals"),
        F.sum(F.abs(col("forecast_qty") - actual)).alias("forecast_error"),
        F.sum(F.abs(col("naive_qty") - actual)).alias("naive_error"),
    ).withColumn("error_ratio", ratio("forecast_error", "naive_error"))
