"""Streaming alerts for products that are out of stock or running low."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.labels import THRESHOLDS, Thresholds
from starledger.functions.periods import month_index
from starledger.streaming.runner import start
from starledger.streaming.sinks import RETAINED_BATCHES, build_filtered_upsert_writer


def track_stock_alerts(
    snapshots: DataFrame,
    output: str,
    every: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
    kept_batches: int = RETAINED_BATCHES,
) -> StreamingQuery:
    """Maintain the products whose latest snapshot triggers an alert, with their count of consecutive alert months.

    A product's state is its latest snapshot and the set of months with an alert, so a late-arriving snapshot can
    increase the count but never overwrites a newer snapshot.
    """
    is_low_stock = (col("demand_qty") > 0) & (
        col("days_of_supply") < thresholds.low_cover
    )
    alert_type = when(col("stockout_qty") > 0, "Stockout").when(is_low_stock, "Low")
    snapshot_struct = struct(
        "month_key",
        alert_type.alias("alert_type"),
        "ending_inventory_qty",
        "stockout_qty",
    )
    products_df = snapshots.groupBy("product_key").agg(
        max_by(snapshot_struct, "month_key").alias("latest"),
        sort_array(
            collect_set(when(alert_type.isNotNull(), month_index("month_key"))),
            asc=False,
        ).alias("alerted"),
    )
    consecutive_months = F.filter(
        "alerted", lambda month, i: month + i == month_index("latest.month_key")
    )
    alerts_df = products_df.select(
        "product_key", "latest.*", size(consecutive_months).alias("alert_months")
    )
    return start(
        build_filtered_upsert_writer(
            alerts_df, output, isnotnull("alert_type"), kept_batches
        ),
        output,
        every,
    )
