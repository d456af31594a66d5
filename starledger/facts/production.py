"""Production fact table: good and defective units, capacity utilization and overtime from the supply plan."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from starledger.functions.numbers import clip_negative, rounded_ratio
from starledger.model import PRODUCTION
from starledger.plans.supply import clean_plan
from starledger.sources.tables import store_declared
from starledger.star import Source, Star

# Capacity utilization above which a production line incurs overtime, and its working hours per month.
OVERTIME_LOAD_THRESHOLD = Decimal("0.82")
HOURS_PER_MONTH = 160


def build_production_fact(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the production fact partitioned by month and return it."""
    star = Star.open(spark, source)
    fact = production_rows(clean_plan(star))
    return store_declared(
        fact, star.output_folder("production-fact", output), PRODUCTION
    )


def production_rows(plan: DataFrame) -> DataFrame:
    """Transform a cleaned supply plan into production fact rows. Produced units are capped at capacity."""
    capacity = col("capacity_units")
    produced_units = least("planned_units", capacity)
    overtime_units = clip_negative(produced_units - capacity * OVERTIME_LOAD_THRESHOLD)
    derived_cols = {
        "actual_good_units": good_units(produced_units),
        "defect_units": defect_units(produced_units),
        "capacity_allocated_units": capacity,
        "overtime_hours": rounded_ratio(overtime_units * HOURS_PER_MONTH, capacity, 1),
        "capacity_utilization": rounded_ratio(produced_units, capacity),
    }
    return plan.withColumns(derived_cols).select(*PRODUCTION.columns)


def defect_units(produced_units: Column) -> Column:
    return F.round(produced_units * col("defect_rate")).cast("bigint")


def good_units(produced_units: Column) -> Column:
    return clip_negative(produced_units - defect_units(produced_units))
