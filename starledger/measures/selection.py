"""Report slicers: filter fact tables and add the columns to group them by."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from starledger.functions.labels import fill_unmapped
from starledger.model import (
    CALENDAR,
    DIMENSIONS,
    FACTS,
    PRODUCTS,
    STAR_TABLES,
    TABLES,
    Table,
)
from starledger.operators.joins import union_by_name
from starledger.star import Star

FilterValue = Collection | Callable[[Column], Column] | str | int
Where = Mapping[str, FilterValue]

# Selects every member of a dimension, which excludes fact rows with a null or unmatched foreign key.
NOT_NULL = isnotnull
# Maximum number of keys per dimension to inline in an IN predicate.
MAX_LISTED_KEYS = 1000

# Column name suffixes of product identifiers, fact row IDs and quantities.
_HIGH_CARDINALITY_SUFFIXES = (
    "product_key",
    "sku",
    "product_name",
    "_id",
    "_qty",
    "_units",
)


@dataclass(frozen=True)
class Field:
    """A star schema column and its output name."""

    table: Table
    column: str
    name: str

    @classmethod
    def named(cls, name: str) -> Field:
        """Resolve `column` or `table.column`. Unqualified names prefer dimension columns over fact columns."""
        qualifier, _, column = name.rpartition(".")
        candidates = [table for table in DIMENSIONS if column in table.columns]
        candidates = candidates or [table for table in FACTS if column in table.columns]
        matches = (
            [t for t in STAR_TABLES if t.name == qualifier and column in t.columns]
            if qualifier
            else candidates
        )
        if not matches:
            raise ValueError(f"The star has no column {name}")
        if len(matches) > 1:
            raise ValueError(
                f"{name} is ambiguous; write {' or '.join(f'{t.name}.{name}' for t in matches)}"
            )
        return cls(
            matches[0],
            column,
            column if matches == candidates else f"{qualifier}_{column}",
        )

    @property
    def alias(self) -> str:
        """The internal column name used during evaluation, prefixed to avoid collisions with fact columns."""
        return f"_by_{self.name}"

    @property
    def grows(self) -> bool:
        """Whether cardinality grows with data volume. True for IDs and numeric values, false for codes and dates."""
        is_unbounded = self.column.endswith(
            _HIGH_CARDINALITY_SUFFIXES
        ) or self.table.columns[self.column].startswith("decimal")
        return is_unbounded and self.table in (PRODUCTS, *FACTS)

    def reaches(self, fact: Table) -> bool:
        return self.table is fact or self.table.name in fact.dimensions

    def label(self, value: Column) -> Column:
        """Return the grouping expression. Null strings become Unmapped, except in the date dimension."""
        should_fill = (
            self.table.columns[self.column] == "string" and self.table is not CALENDAR
        )
        return (fill_unmapped(value) if should_fill else value).alias(self.alias)


class Selection:
    """A set of column filters. Values for one column are combined with OR, and columns are combined with AND.

    A filter is a single value, a collection of values (where None matches null), or a function that takes the
    column and returns a predicate.
    """

    def __init__(self, where: Where | None = None):
        self._where = dict(where or {})
        self._choices = [
            (Field.named(name), filter_value)
            for name, filter_value in self._where.items()
        ]
        self.fields = [field for field, _ in self._choices]

    def without(self, should_drop: Callable[[Field], bool]) -> Selection:
        return Selection(
            {
                name: value
                for name, value in self._where.items()
                if not should_drop(Field.named(name))
            }
        )

    def limits(self, table: Table) -> bool:
        return any(field.table is table for field in self.fields)

    def members(self, star: Star, table: Table) -> DataFrame:
        """Return the rows of a table that match the filters on its own columns."""
        df = star[table]
        for field, filter_value in self._choices:
            if field.table is table:
                df = df.where(_build_predicate(col(field.column), filter_value))
        return df

    def members_and_unknown(self, star: Star, table: Table) -> DataFrame:
        """Return `members`, plus an all-null row for the unknown member if the table is an unfiltered dimension."""
        if table in FACTS or self.limits(table):
            return self.members(star, table)
        return union_by_name(
            [star[table], star.spark.range(1, numPartitions=1).select()]
        )

    def narrowed(self, star: Star, fact: Table) -> DataFrame:
        """Pre-filter a fact table by foreign key for each filtered dimension with at most `MAX_LISTED_KEYS` matches.

        A join would scan the whole fact table, whereas an IN predicate is pushed down and skips row groups.
        """
        df = star[fact]
        for dimension, foreign_key in (
            (TABLES[name], foreign_key) for name, foreign_key in fact.dimensions.items()
        ):
            if self.limits(dimension):
                keys_df = self.members(star, dimension).select(*dimension.key)
                keys = [key for (key,) in keys_df.take(MAX_LISTED_KEYS + 1)]
                df = (
                    df.where(col(foreign_key).isin(keys))
                    if len(keys) <= MAX_LISTED_KEYS
                    else df
                )
        return df

    def rows(
        self,
        star: Star,
        fact: Table,
        group_fields: Sequence[Field] = (),
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Filter a fact table, or the subset of it given as `among`, and add `group_fields` under their aliases.

        Only filters on the fact table and its own dimensions apply. Rows with a null or unmatched foreign key to a
        filtered dimension are dropped.
        """
        star = star if among is None else star.replace(**{fact.name: among})
        df = self.members(star, fact)
        for dimension in sorted(
            (TABLES[name] for name in fact.dimensions),
            key=lambda table: table is PRODUCTS,
        ):
            dim_cols = [
                col(field.column).alias(field.alias)
                for field in group_fields
                if field.table is dimension
            ]
            if dim_cols or self.limits(dimension):
                dim_df = self.members(star, dimension).select(*dimension.key, *dim_cols)
                df = star.join_members(
                    df, dimension, dim_df, "inner" if self.limits(dimension) else "left"
                )
        group_cols = [
            field.label(col(field.column if field.table is fact else field.alias))
            for field in group_fields
        ]
        return df.select(*star[fact].columns, *group_cols)


def _build_predicate(column: Column, filter_value: FilterValue) -> Column:
    if callable(filter_value):
        return filter_value(column)
    values = (
        list(filter_value)
        if isinstance(filter_value, Collection) and not isinstance(filter_value, str)
        else [filter_value]
    )
    predicate = column.isin([value for value in values if value is not None])
    return predicate | column.isNull() if None in values else predicate
