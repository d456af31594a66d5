"""Queries for the three dashboard pages and their slicers.

Every page takes the current slicer selections as `where`, for example
`{"business_quarter": ["Q13", "Q14"], "product_name": [...], "channel_name": [...], "region_name": [...]}`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    grouping,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from starledger.functions.labels import fill_unmapped
from starledger.functions.numbers import or_zero
from starledger.measures.definitions import MeasureSet
from starledger.measures.evaluation import evaluate
from starledger.measures.selection import Selection, Where
from starledger.model import CALENDAR, CHANNELS, ORDERS, PRODUCTS, REGIONS, TOTAL
from starledger.operators.joins import join_totals_to_spine, union_by_name
from starledger.operators.ordering import descending_sort_keys, with_row_number
from starledger.operators.repeats import flag_duplicates
from starledger.star import Source, Star

# Maps each slicer to its dimension table and the column whose values it lists.
SLICERS = {
    "quarter": (CALENDAR, "business_quarter"),
    "product": (PRODUCTS, "product_name"),
    "channel": (CHANNELS, "channel_name"),
    "region": (REGIONS, "region_name"),
}

_OVERVIEW_MEASURES = (
    "total_sales",
    "gross_profit",
    "gross_margin",
    "fill_rate",
    "on_time_order_rate",
    "capacity_utilization",
    "closing_cash",
)
_MIX_MEASURES = (
    "total_sales",
    "gross_profit",
    "gross_margin",
    "average_selling_price",
    "ordered_units",
    "on_time_order_rate",
)
_SERVICE_MEASURES = ("on_time_order_rate", "capacity_utilization")
_SUPPLY_CARDS = (
    *_SERVICE_MEASURES,
    "ending_inventory",
    "days_of_supply",
    "stockout_units",
    "closing_cash",
)


def dashboard_overview(
    spark: SparkSession, source: Source, where: Where | None = None
) -> DataFrame:
    """Return sales, profit, service levels, utilization and closing cash per quarter, with totals for the KPI cards."""
    star = Star.open(spark, source)
    return evaluate(
        star,
        _OVERVIEW_MEASURES,
        where=where,
        periods=["business_quarter", TOTAL],
        keep_empty=True,
    )


def dashboard_product_channel(
    spark: SparkSession, source: Source, where: Where | None = None
) -> DataFrame:
    """Return sales measures in total and ranked by product name, SKU, channel and region, scanning the orders once."""
    star = Star.open(spark, source)
    measure_set = MeasureSet(_MIX_MEASURES)
    pre_aggregated = (
        Selection(where)
        .rows(star, ORDERS)
        .groupingSets(
            [["product_key"], ["channel_key", "region_key"]],
            "product_key",
            "channel_key",
            "region_key",
        )
        .agg(
            (grouping("product_key") == 0).alias("is_product"),
            *measure_set.aggregates(),
        )
    )
    labelled = star.label(
        pre_aggregated, "channel_name", "region_name", how="left"
    ).join(star[PRODUCTS], "product_key", "left")
    labels_by_grain = when(
        col("is_product"), _label_map(product=col("product_name"), sku=col("sku"))
    ).otherwise(
        _label_map(
            total=lit(TOTAL), channel=col("channel_name"), region=col("region_name")
        )
    )
    member_totals = (
        labelled.select("*", explode(labels_by_grain).alias("grain", "label"))
        .groupBy("grain", fill_unmapped("label").alias("member_label"))
        .agg(*measure_set.subtotals())
        .select("grain", "member_label", *measure_set.values())
    )
    ranked = with_row_number(
        member_totals,
        by=["grain"],
        order=[*descending_sort_keys("total_sales"), "member_label"],
    )
    return ranked.select("grain", "member_label", "position", *measure_set.names)


def dashboard_supply_cash(
    spark: SparkSession, source: Source, where: Where | None = None
) -> DataFrame:
    """Return the supply and cash page's measures in long format.

    Includes the KPI cards, utilization and on-time rate by quarter, inventory by product and outflow by category.
    """
    star = Star.open(spark, source)
    by_period = evaluate(
        star, _SUPPLY_CARDS, where=where, periods=["business_quarter", TOTAL]
    )
    inventory_measures = ("ending_inventory", "stockout_units")
    period_grain = when(col("period_label") == TOTAL, "total").otherwise("quarter")
    is_shown = (col("grain") == "total") | col("measure").isin(*_SERVICE_MEASURES)
    return union_by_name(
        [
            _unpivot_measures(by_period, period_grain).where(is_shown),
            _unpivot_measures(
                evaluate(star, inventory_measures, ["product_name"], where),
                lit("product"),
            ),
            _unpivot_measures(
                evaluate(star, ["cash_outflow"], ["flow_category_cn"], where),
                lit("cash_category"),
            ),
        ]
    )


def slicer_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ordered values of the four slicers, with exact distinct order and product counts for each value."""
    star = Star.open(spark, source)
    key_cols = ["slicer", "slicer_value"]
    options = union_by_name(
        star[dimension].select(
            lit(slicer).alias("slicer"),
            col(name).alias("slicer_value"),
            *(["quarter_seq"] if dimension is CALENDAR else []),
        )
        for slicer, (dimension, name) in SLICERS.items()
    ).distinct()
    slicer_cols = {slicer: name for slicer, (_, name) in SLICERS.items()}
    # An id that occurs once counts as one order in any group, so only duplicate ids need a distinct count.
    duplicate_id = when(col("repeats"), col("order_id")).alias("repeated_id")
    unique_id_count = or_zero(F.sum(when(isnull("repeated_id"), col("count"))))
    counts = (
        star.label(
            flag_duplicates(star[ORDERS], ORDERS.key, "repeats"),
            *slicer_cols.values(),
            how="left",
        )
        .unpivot(
            [duplicate_id, "product_key"],
            [col(name).alias(slicer) for slicer, name in slicer_cols.items()],
            *key_cols,
        )
        .groupBy(*key_cols, "product_key", "repeated_id")
        .count()
        .groupBy(*key_cols)
        .agg(
            (unique_id_count + count_distinct("repeated_id")).alias("distinct_orders"),
            count_distinct("product_key").alias("distinct_products"),
        )
    )
    ordered = with_row_number(
        options, by=["slicer"], order=["quarter_seq", "slicer_value"]
    ).drop("quarter_seq")
    return join_totals_to_spine(ordered, key_cols, counts)


def _label_map(**by_grain: Column) -> Column:
    return map_from_arrays(lit(list(by_grain)), array(*by_grain.values()))


def _unpivot_measures(result: DataFrame, grain: Column) -> DataFrame:
    """Unpivot a result with a single label column to one row per label and measure, dropping missing values."""
    label, *measures = result.columns
    value_cols = [col(name).cast("double").alias(name) for name in measures]
    id_cols = [grain.alias("grain"), col(label).alias("member_label")]
    return result.unpivot(id_cols, value_cols, "measure", "measure_value").dropna(
        subset="measure_value"
    )
