"""Fact rows enriched with dimension labels. Row counts are preserved, and unmatched keys get placeholder labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.model import INVENTORY, ORDERS, PRODUCTION, UNMAPPED, Table
from starledger.star import Source, Star

DETAIL_LABELS = {
    ORDERS: ["product_family", "sku", "channel_name", "region_name", "quarter_seq"],
    INVENTORY: ["quarter_seq", "sku"],
    PRODUCTION: ["quarter_seq", "sku"],
}


def with_dimension_labels(star: Star, fact: Table) -> DataFrame:
    """Left join a fact to its `DETAIL_LABELS`, using `UNMAPPED` (0 for the quarter) for null or unmatched keys."""
    label_cols = DETAIL_LABELS[fact]
    enriched_df = star.label(star[fact], *label_cols, how="left").select(
        *fact.columns, *label_cols
    )
    return enriched_df.fillna(
        {name: 0 if name == "quarter_seq" else UNMAPPED for name in label_cols}
    )


def order_lookup_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's net sales with its product family, SKU, channel, region and quarter."""
    return with_dimension_labels(Star.open(spark, source), ORDERS).select(
        "order_id", "net_sales", *DETAIL_LABELS[ORDERS]
    )
