"""Resolve the current state of orders, where each revision is a full snapshot of the order line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

# Conditions an order must meet to count as a sale, keyed by the rejection reason recorded on failure.
ACCEPTANCE_RULES = {
    "quantity_not_positive": "ordered_qty > 0",
    "sales_not_positive": "net_sales > 0",
}


def get_latest_orders(messages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `order_id` with the given columns from its latest revision.

    Partial aggregation runs before the shuffle, so even a heavily duplicated message is shuffled only once per task.
    Messages with the same revision are exact duplicates, so each column can be selected independently without a sort.
    """
    return messages.groupBy("order_id").agg(
        *[max_by(name, "revision").alias(name) for name in columns]
    )
