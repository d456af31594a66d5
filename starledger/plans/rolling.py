"""Rolling supply plan, in which each month starts from the previous month's ending inventory.

Net requirements drive capacity allocation, which determines inventory and in turn the next month's requirements,
so months must be processed sequentially. Plants are independent unless a product moves between them.
Plants within the row limit are therefore planned in parallel, in batches within tasks, after a single shuffle.
Larger ones use distributed Spark jobs, one month at a time. Both paths produce the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, pmod, xxhash64

from starledger.facts.production import good_units
from starledger.functions.numbers import clip_negative, or_zero
from starledger.operators.graph import connected_components
from starledger.operators.joins import lookup_join, union_by_name
from starledger.plans.supply import (
    StockRule,
    plan_with_safety_stock,
    allocate_pooled_capacity,
)
from starledger.session import ship_with_tasks, shuffle_partitions
from starledger.sources.tables import store_table
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

# Same levels as the standard stock policy, except that any other family defaults to family L's base level.
ROLLING_POLICY = (
    StockRule(65),
    StockRule(-20, families=("H",)),
    StockRule(20, first_quarter=11),
    StockRule(35, families=("L",), first_quarter=13, last_quarter=13),
)

# A task needs about 200 bytes of memory per plan row.
ROWS_PER_TASK = 1_000_000

_RESULT_COLUMNS = (
    "beginning_qty",
    "need_units",
    "allocated_units",
    "good_units",
    "shipped_qty",
    "stockout_qty",
    "ending_qty",
)
_COLUMNS = ("month_key", "product_key", *_RESULT_COLUMNS)
_BASIS_POINTS = 10_000


def rolling_supply_plan(
    spark: SparkSession,
    source: Source,
    policy: Sequence[StockRule] = ROLLING_POLICY,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute net requirements, allocated capacity, output, shipments and inventory per planned month and product."""
    plan = checkpointed(
        plan_with_safety_stock(Star.open(spark, source), policy).select(
            "month_key",
            "product_key",
            "plant_key",
            "forecast_qty",
            "safety_stock",
            "capacity_units",
            least("defect_rate", lit(1)).alias("defect_rate"),
        )
    )
    plants = checkpointed(assign_planning_units(plan))
    fits_in_task = col("unit_rows") <= rows_per_task
    total_rows, all_fit = plants.agg(
        or_zero(F.sum("plant_rows")), count_if(~fits_in_task) == 0
    ).first()
    plan = lookup_join(plan, plants, ["plant_key"])

    num_batches = max(
        shuffle_partitions(spark), 4 * total_rows // max(rows_per_task, 1)
    )
    planned = (
        plan.where(fits_in_task)
        .withColumn("defect_rate", (col("defect_rate") * _BASIS_POINTS).cast("bigint"))
        .groupBy(pmod(xxhash64("unit"), lit(num_batches)))
        .applyInArrow(
            ship_with_tasks(_plan_in_task),
            ", ".join(f"{name} bigint" for name in _COLUMNS),
        )
    )
    return (
        planned
        if all_fit
        else planned.unionByName(_plan_month_by_month(plan.where(~fits_in_task)))
    )


def assign_planning_units(plan: DataFrame) -> DataFrame:
    """Return each plant with its planning unit and the row counts of both.

    A planning unit is a connected component of plants linked by shared products, directly or transitively.
    """
    first_plant = F.min("plant_key").over(Window.partitionBy("product_key"))
    pair_counts = (
        plan.groupBy("product_key", "plant_key")
        .count()
        .withColumn("first_plant", first_plant)
    )
    pair_counts = checkpointed(
        pair_counts.groupBy("plant_key", "first_plant").agg(
            F.sum("count").alias("count")
        )
    )
    plants = pair_counts.groupBy("plant_key").agg(F.sum("count").alias("plant_rows"))
    edges = pair_counts.selectExpr("plant_key AS left", "first_plant AS right").where(
        "left != right"
    )
    if edges.isEmpty():
        return plants.selectExpr("*", "plant_key AS unit", "plant_rows AS unit_rows")
    plants = plants.join(
        connected_components(edges).toDF("plant_key", "unit"), "plant_key", "left"
    )
    plants = plants.withColumn("unit", coalesce("unit", "plant_key"))
    return lookup_join(
        plants,
        plants.groupBy("unit").agg(F.sum("plant_rows").alias("unit_rows")),
        ["unit"],
    )


def _plan_in_task(plan: pa.Table) -> pa.Table:
    """Plan a batch of complete planning units, iterating over months and vectorizing across products."""
    plan = plan.sort_by(
        [(name, "ascending") for name in ("month_key", "plant_key", "product_key")]
    )
    cols = {name: plan[name].to_numpy() for name in plan.column_names}
    products, product_idx = np.unique(cols["product_key"], return_inverse=True)
    stock = np.zeros(len(products), dtype=np.int64)
    results = []
    for month_idx in np.split(
        np.arange(len(plan)), np.flatnonzero(np.diff(cols["month_key"])) + 1
    ):
        forecast = cols["forecast_qty"][month_idx]
        beginning = stock[product_idx[month_idx]]
        required = np.maximum(0, forecast + cols["safety_stock"][month_idx] - beginning)
        allocated = _allocate_pooled_capacity(
            cols["plant_key"][month_idx],
            cols["capacity_units"][month_idx],
            required + 1,
        )
        produced = np.minimum(required, allocated)
        # Split off multiples of 10,000 units before multiplying to avoid int64 overflow.
        (quotient, remainder), defect_bps = (
            np.divmod(produced, _BASIS_POINTS),
            cols["defect_rate"][month_idx],
        )
        good_qty = (
            produced
            - quotient * defect_bps
            - (remainder * defect_bps + _BASIS_POINTS // 2) // _BASIS_POINTS
        )
        shipped = np.minimum(forecast, beginning + good_qty)
        stock[product_idx[month_idx]] = ending = beginning + good_qty - shipped
        results.append(
            [
                beginning,
                required,
                allocated,
                good_qty,
                shipped,
                forecast - shipped,
                ending,
            ]
        )
    return pa.table(
        [plan["month_key"], plan["product_key"], *np.hstack(results)], names=_COLUMNS
    )


def _allocate_pooled_capacity(
    plant_keys: np.ndarray, capacity: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Allocate each plant's total capacity by the largest remainder method. Rows must be sorted by plant, product."""
    _, start_idx, plant_idx = np.unique(
        plant_keys, return_index=True, return_inverse=True
    )

    def sum_by_plant(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, start_idx)[plant_idx]

    total_capacity = sum_by_plant(capacity)
    total_weight = sum_by_plant(weight)
    may_overflow = (
        int(total_capacity.max()) * int(weight.max()) > np.iinfo(np.int64).max
    )
    numerator = (
        total_capacity.astype(object) if may_overflow else total_capacity
    ) * weight
    base_share = (numerator // total_weight).astype(np.int64)
    remainder = (numerator % total_weight).astype(np.int64)
    remainder_rank = (
        np.argsort(np.lexsort((-remainder, plant_idx))) - start_idx[plant_idx]
    )
    return base_share + (remainder_rank < total_capacity - sum_by_plant(base_share))


def _plan_month_by_month(plan: DataFrame) -> DataFrame:
    """Plan units of any size using a few Spark jobs per month, truncating lineage after each month."""
    spark = plan.sparkSession
    plan = store_table(
        plan, output_folder(spark, "rolling-plan"), "large_plants", month="month_key"
    )
    months = sorted(
        row.month_key for row in plan.select("month_key").distinct().collect()
    )
    stock = plan.select("product_key", lit(0).cast("bigint").alias("stock")).limit(0)
    beginning = col("beginning_qty")
    forecast = col("forecast_qty")
    results = []
    for month in months:
        requirements = checkpointed(
            plan.where(col("month_key") == month)
            .join(stock, "product_key", "left")
            .withColumn("beginning_qty", or_zero("stock"))
            .withColumn(
                "need_units", clip_negative(forecast + col("safety_stock") - beginning)
            )
        )
        planned = (
            allocate_pooled_capacity(requirements)
            .withColumnRenamed("share", "allocated_units")
            .withColumn(
                "good_units", good_units(least("need_units", "allocated_units"))
            )
            .withColumn("shipped_qty", least(forecast, beginning + col("good_units")))
            .withColumn("stockout_qty", forecast - col("shipped_qty"))
            .withColumn(
                "ending_qty", beginning + col("good_units") - col("shipped_qty")
            )
            .select(*_COLUMNS)
        )
        results.append(planned)
        joined = stock.join(planned, "product_key", "full")
        updated_stock = joined.select(
            "product_key", coalesce("ending_qty", "stock").alias("stock")
        )
        stock = store_table(
            updated_stock, output_folder(spark, "rolling-plan"), "stock"
        )
    return union_by_name(results)
