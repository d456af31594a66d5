"""Production plan attainment, with a breakdown of the shortfall by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from starledger.functions.numbers import clip_negative, ratio
from starledger.model import PRODUCTION, PRODUCTS
from starledger.star import Source, Star


def production_plan_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Return planned and good units per SKU and quarter, splitting the shortfall into capacity, defects and other.

    Capacity shortfall is computed per month, so spare capacity in one month never offsets a shortage in another.
    `other_shortfall_units` is negative when output exceeds what the plan and capacity allowed. Rows are deduplicated,
    and dropped if any of their four quantities is null or negative.
    """
    star = Star.open(spark, source)
    unit_cols = ("planned_units", "actual_good_units", "defect_units")
    planned, good, defects, capacity = map(
        col, (*unit_cols, "capacity_allocated_units")
    )
    valid_df = star.once(PRODUCTION).where(
        (planned >= 0) & (good >= 0) & (defects >= 0) & (capacity >= 0)
    )
    capacity_shortfall = clip_negative(planned - capacity)
    hour_cols = ("downtime_hours", "overtime_hours")
    return (
        star.label(valid_df, "quarter_seq")
        .groupBy("quarter_seq", "product_key")
        .agg(
            *[F.sum(name).alias(name) for name in unit_cols],
            F.sum(capacity_shortfall).alias("capacity_shortfall_units"),
            F.sum(planned - good - defects - capacity_shortfall).alias(
                "other_shortfall_units"
            ),
            count_if(capacity_shortfall > 0).cast("int").alias("constrained_months"),
            ratio(F.sum(good), F.sum(planned)).alias("plan_attainment"),
            ratio(F.sum(defects), F.sum(good + defects)).alias("defect_rate"),
            *[
                F.sum(clip_negative(name)).cast("decimal(20,1)").alias(name)
                for name in hour_cols
            ],
        )
        .where(col("product_key").isin(star[PRODUCTS].select("product_key")))
    )
