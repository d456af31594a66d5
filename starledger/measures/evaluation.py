"""Evaluate measures from multiple fact tables into a single result.

Each fact table is pre-aggregated by month and grouping columns, then rolled up by period. A running balance
therefore costs no more than a plain total, and fact tables are only combined after aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, struct, when

from starledger.measures.definitions import Measure, MeasureSet, Span, Term
from starledger.measures.periods import Periods
from starledger.measures.selection import Field, Selection, Where
from starledger.model import ALL, CALENDAR, FACTS, PRODUCTS, Table
from starledger.operators.joins import (
    lookup_join,
    merge_by_key,
    cross_join_members,
    union_by_name,
)
from starledger.star import Star


def evaluate(
    star: Star,
    measures: Iterable[Measure | str],
    by: Sequence[str] = (),
    where: Where | None = None,
    periods: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Compute the measures, grouped by the columns in `by` and filtered by `where`.

    Filters and groupings apply to a fact table only if they are on its own columns or its dimensions. Its values
    repeat across other groupings: closing cash is the same for every channel. A measure with no input rows is null,
    and rows where every measure is null are dropped unless `keep_empty` is set.

    A fact column is combined only with the dimension members it occurs with: grouping by `sku` and `order_id` shows
    each order with its own product's inventory. Unrelated codes and dates are cross joined. Unrelated
    high-cardinality columns (products, IDs and numeric values) form separate grouping sets that are unioned instead:
    grouping by `order_id` and `cashflow_id` gives each order a row for (all) ledger entries, and each entry a row for
    (all) orders. In numeric columns, (all) is represented as null.

    `periods` requests multiple time grains at once. It lists string columns of the date dimension, or `TOTAL` for
    the total over all selected months. Their values appear in a leading `period_label` column.
    """
    measure_set = MeasureSet(measures)
    selection = Selection(where)
    fields = [Field.named(name) for name in by]

    def evaluate_grouping(grouping: list[Field]) -> DataFrame:
        group_cols = [
            (
                col(field.alias) if field in grouping else _rollup_placeholder(field)
            ).alias(field.name)
            for field in fields
        ]
        terms_df = _aggregate_terms(
            star, measure_set, selection, grouping, periods, keep_empty
        )
        return terms_df.select(
            *(["period_label"] if periods else []), *group_cols, *measure_set.values()
        )

    result = union_by_name(map(evaluate_grouping, _split_groupings(fields)))
    return result if keep_empty else result.dropna(how="all", subset=measure_set.names)


def _split_groupings(fields: Sequence[Field]) -> list[list[Field]]:
    """Split fields into grouping sets whose high-cardinality fields come from one table and its dimensions.

    Low-cardinality fields are included in every grouping set.
    """
    tables = list(dict.fromkeys(field.table for field in fields if field.grows))
    if any(PRODUCTS.name in table.dimensions for table in tables):
        tables = [table for table in tables if table is not PRODUCTS]
    return [
        [field for field in fields if not field.grows or field.reaches(table)]
        for table in tables
    ] or [[*fields]]


def _rollup_placeholder(field: Field) -> Column:
    sql_type = field.table.columns[field.column]
    return lit(ALL if sql_type == "string" else None).cast(sql_type)


def _aggregate_terms(
    star: Star,
    measure_set: MeasureSet,
    selection: Selection,
    fields: list[Field],
    periods: Sequence[str],
    keep_empty: bool,
) -> DataFrame:
    """Return one column per term and one row per period and combination of `fields`."""
    time_periods = Periods(
        star, selection, [field for field in fields if field.table is CALENDAR], periods
    )
    grid = _ResultGrid(
        star,
        selection,
        time_periods,
        [field for field in fields if field.table is not CALENDAR],
    )

    # Terms share a scan of their fact table unless they need different rows or a different grouping.
    terms_by_scan = defaultdict(list)
    for term in measure_set.terms:
        ignored_cols = frozenset(term.ignoring) & {
            field.name for field in (*fields, *selection.fields)
        }
        terms_by_scan[
            term.fact,
            ignored_cols,
            None if _needs_monthly_aggregation(term) else term.span,
        ].append(term)
    agg_dfs = [
        grid.aggregate(measure_set, terms, ignored_cols)
        for (_, ignored_cols, _), terms in terms_by_scan.items()
    ]
    if keep_empty:
        agg_dfs.append(time_periods.listed())

    merge_keys = [*time_periods.columns, *[field.alias for field in grid.labels]]
    return merge_by_key(merge_keys, [grid.spread(df) for df in agg_dfs]).where(
        "_is_member"
    )


@dataclass(frozen=True)
class _ResultGrid:
    """The possible rows of a result, defined by its periods and the members of its non-date grouping fields."""

    star: Star
    selection: Selection
    time: Periods
    labels: Sequence[Field]

    def aggregate(
        self,
        measure_set: MeasureSet,
        terms: Sequence[Term],
        ignored_cols: Collection[str],
    ) -> DataFrame:
        """Aggregate terms that share a scan by period and by the grouping fields that apply to them."""
        fact = terms[0].fact
        spans = {term.span for term in terms}
        group_fields = [
            field
            for field in self.labels
            if field.reaches(fact) and field.name not in ignored_cols
        ]
        aliases = [field.alias for field in group_fields]
        selection = self.selection.without(
            lambda field: field.table is CALENDAR or field.name in ignored_cols
        )
        df = selection.rows(
            self.star,
            fact,
            group_fields,
            self.time.in_reach(self.star[fact], fact.month, spans),
        )

        agg_exprs = measure_set.aggregates(terms)
        if _needs_monthly_aggregation(terms[0]):
            df = df.groupBy("_month", *aliases).agg(*agg_exprs)
            agg_exprs = [
                _aggregate_across_months(measure_set.alias(term), term.span)
                for term in terms
            ]
        return (
            self.time.assign(df, spans)
            .groupBy(*self.time.columns, *aliases)
            .agg(*agg_exprs)
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate a fact table's aggregates across the grouping fields that don't apply to it.

        `_is_member` is false on placeholder rows for the unknown member, which only supply a value if that member
        occurs elsewhere in the result.
        """
        df = df.withColumn("_is_member", lit(True))
        for table in sorted(
            dict.fromkeys(field.table for field in self.labels),
            key=lambda table: table not in FACTS,
        ):
            existing_fields = [
                field for field in self.labels if field.alias in df.columns
            ]
            if all(
                field in existing_fields
                for field in self.labels
                if field.table is table
            ):
                continue
            fields = [field for field in self.labels if field.reaches(table)]
            members_df = self._members(table, fields)
            if join_cols := [
                field.alias for field in fields if field in existing_fields
            ]:
                join_key = struct(*join_cols).alias("_key")
                df = lookup_join(
                    members_df.select("*", join_key).drop(*join_cols),
                    df.select("*", join_key),
                    ["_key"],
                )
            elif _cardinality_class(fields) > _cardinality_class(existing_fields):
                df = cross_join_members(members_df, df)
            else:
                df = cross_join_members(df, members_df)
            df = df.withColumn(
                "_is_member", col("_is_member") & col("_is_listed")
            ).drop("_key", "_is_listed")
        return df

    def _members(self, table: Table, fields: Sequence[Field]) -> DataFrame:
        """Return the distinct combinations of `fields` in a dimension, or in a fact table joined to its dimensions."""
        if table in FACTS:
            df = self.selection.without(lambda field: field.table is CALENDAR).rows(
                self.star, table, fields
            )
            return df.select(
                *[field.alias for field in fields], lit(True).alias("_is_listed")
            ).distinct()
        group_cols = [field.label(col(field.column)) for field in fields]
        is_listed = isnotnull(table.key[0]).alias("_is_listed")
        return (
            self.selection.members_and_unknown(self.star, table)
            .select(*group_cols, is_listed)
            .distinct()
        )


def _needs_monthly_aggregation(term: Term) -> bool:
    return term.additive or term.span is Span.MONTHLY_MEAN


def _aggregate_across_months(col_name: str, span: Span) -> Column:
    monthly_value = when(col(span.name), col(col_name))
    return (
        avg(monthly_value.cast("double"))
        if span is Span.MONTHLY_MEAN
        else F.sum(monthly_value)
    ).alias(col_name)


def _cardinality_class(fields: Sequence[Field]) -> int:
    """Classify the fields' cardinality: 0 for small dimensions, 1 for fact attributes, 2 for products and IDs."""
    if any(
        field.table is PRODUCTS
        or (field.table in FACTS and field.column in field.table.key)
        for field in fields
    ):
        return 2
    return int(any(field.table in FACTS for field in fields))
