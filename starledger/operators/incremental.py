"""Incrementally maintain monthly order totals as orders are revised, without a full recompute.

A higher revision of an order retracts the line contributed by the superseded revision and adds its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode, struct, when

from starledger.functions.numbers import money, or_zero
from starledger.functions.periods import month_key
from starledger.functions.rules import Rules, first_failed_rule


@dataclass(frozen=True)
class OrderTotals:
    """Aggregates `order_lines` and `sums` by order month and `by`, over orders whose highest revision passes `rules`.

    `by` and `sums` are expressions over an order-entry message.
    """

    by: Mapping[str, Column]
    sums: Mapping[str, Column]
    rules: Rules

    @property
    def key(self) -> list[str]:
        return ["month_key", *self.by]

    def lines(self, messages: DataFrame) -> DataFrame:
        """Return each message's `order_id`, `revision` and the `line` it contributes (null if it fails validation)."""
        line = struct(
            month_key("order_date").alias("month_key"),
            *[value.alias(name) for name, value in self.by.items()],
            lit(1).alias("order_lines"),
            *[or_zero(value).alias(name) for name, value in self.sums.items()],
        )
        is_valid = first_failed_rule(self.rules).isNull()
        return messages.select(
            "order_id", "revision", when(is_valid, line).alias("line")
        )

    def changes(self, latest_df: DataFrame) -> DataFrame:
        """Return signed deltas: each latest revision's `line` and a retraction of its `superseded` line."""
        lines = latest_df.select(
            posexplode(array("line", "superseded")).alias("age", "one")
        ).select("age", "one.*")
        signed_cols = {
            name: expr(f"if(age = 0, {name}, -{name})") for name in self._summed
        }
        return lines.dropna(subset="order_lines").withColumns(signed_cols).drop("age")

    def totals(self, df: DataFrame) -> DataFrame:
        """Sum order lines, deltas or existing totals by `key`."""
        money_cols = {
            name for name, sql_type in df.dtypes if sql_type.startswith("decimal")
        }
        agg_exprs = [
            (money(F.sum(name)) if name in money_cols else F.sum(name)).alias(name)
            for name in self._summed
        ]
        return df.groupBy(*self.key).agg(*agg_exprs)

    @property
    def _summed(self) -> list[str]:
        return ["order_lines", *self.sums]
