"""Bridge table between reporting periods and the months they cover. Its size depends only on the date dimension."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    struct,
    when,
)

from starledger.measures.definitions import Span
from starledger.measures.selection import Field, Selection
from starledger.model import CALENDAR, TOTAL
from starledger.operators.joins import cross_join_members
from starledger.sources.workspace import checkpointed
from starledger.star import Star


class Periods:
    """The selected months, grouped by date dimension `fields` and by a `period_label` for each of the time `grains`."""

    def __init__(
        self,
        star: Star,
        selection: Selection,
        fields: Sequence[Field],
        grains: Sequence[str],
    ):
        period_cols = {field.alias: col(field.column) for field in fields}
        if grains:
            labels = [lit(TOTAL) if grain == TOTAL else col(grain) for grain in grains]
            period_cols["period_label"] = explode(array_compact(array(*labels)))
        self.columns = list(period_cols)
        self._star = star
        self._has_unknown_month = not selection.limits(CALENDAR)

        # Wrap the month in a struct so that the unknown (null) month survives collect_list and can be matched.
        month = col("date_key")
        month_struct = struct("date_key")
        periods = (
            selection.members_and_unknown(star, CALENDAR)
            .withColumns(period_cols)
            .groupBy(*period_cols)
            .agg(
                collect_list(month_struct).alias("months"),
                F.max(month).alias("last_month"),
                F.max("quarter_seq").alias("last_quarter"),
            )
        )
        is_selected = array_contains("months", month_struct)
        span_conditions = {
            Span.PERIOD: is_selected,
            Span.LAST_MONTH: month == col("last_month"),
            Span.MONTHLY_MEAN: is_selected & month.isNotNull(),
            Span.TO_DATE: month <= col("last_month"),
            Span.PREVIOUS_QUARTER: col("quarter_seq") == col("last_quarter") - 1,
        }
        all_months = (
            Selection().members_and_unknown(star, CALENDAR).select(month, "quarter_seq")
        )
        flags = [
            condition.alias(span.name) for span, condition in span_conditions.items()
        ]
        self._bridge = checkpointed(
            cross_join_members(periods, all_months).select(
                *period_cols, month.alias("_month"), *flags
            )
        )

    def listed(self) -> DataFrame:
        return self._bridge.select(*self.columns).distinct()

    def in_reach(
        self, df: DataFrame, month_column: str, spans: Collection[Span]
    ) -> DataFrame:
        """Return the fact rows that any period needs, adding `_month` (null if not in the date dimension)."""
        month = col(month_column)
        if self._has_unknown_month and Span.PERIOD in spans:
            return self._star.mark_known(df, CALENDAR).withColumn(
                "_month", when(col("in_dim_date"), month)
            )
        # Filter on literal month keys to enable partition pruning and row group skipping on stored fact tables.
        month_keys = {key for (key,) in self._within(spans).select("_month").collect()}
        return df.where(month.isin(sorted(month_keys))).withColumn("_month", month)

    def assign(self, df: DataFrame, spans: Collection[Span]) -> DataFrame:
        """Join each row to every period that covers its `_month`, with a boolean flag column per span."""
        bridge = self._within(spans).withColumnRenamed("_month", "_drawn_on")
        return df.join(broadcast(bridge), col("_month").eqNullSafe(col("_drawn_on")))

    def _within(self, spans: Collection[Span]) -> DataFrame:
        return self._bridge.where(
            " OR ".join(span.name for span in Span if span in spans)
        )
