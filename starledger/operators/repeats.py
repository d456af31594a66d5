"""Duplicate key handling: deduplicate exact copies and flag conflicting versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, lit, rank, row_number, struct

from starledger.operators.joins import lookup_join, union_by_name
from starledger.sources.workspace import checkpointed

# Maximum number of rows per key to compare in a single task.
MAX_ROWS_PER_KEY = 100_000


def flag_duplicates(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean column marking rows whose key occurs more than once. Key comparison is null-safe."""
    key_struct = struct(*key).alias("_key")
    duplicate_keys = (
        df.groupBy(*key)
        .count()
        .where(col("count") > 1)
        .select(key_struct, lit(True).alias(flag_col))
    )
    return (
        lookup_join(df.select("*", key_struct), duplicate_keys, ["_key"], "left")
        .drop("_key")
        .fillna(False, flag_col)
    )


def find_duplicate_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return flag_duplicates(df, key, "_repeats").where("_repeats").drop("_repeats")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in `copies`, using one scan and one shuffle with partial aggregation."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def distinct_versions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate and checkpoint the rows, adding `copies` and flagging keys with multiple versions `is_contested`."""
    return flag_duplicates(
        checkpointed(deduplicate_with_counts(df)), key, "is_contested"
    )


def sorted_versions(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    max_per_key: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Return `distinct_versions` range-partitioned by `order`, which must name the key columns.

    The input should be materialized. The range shuffle also co-locates exact duplicates and versions that tie on
    `order`. Versions with different sort keys are detected first, from the sort columns alone, and a placeholder row
    is inserted next to each of them.
    """
    if (
        not deduplicate_with_counts(df.select(*key))
        .where(col("copies") > max_per_key)
        .isEmpty()
    ):
        # Hot keys justify an extra shuffle, which pre-aggregates duplicates and spreads versions across partitions.
        return distinct_versions(df, key).repartitionByRange(*order, *df.columns)

    sort_cols = [
        expr if isinstance(expr, str) else f"_term_{i}" for i, expr in enumerate(order)
    ]
    keyed_df = df.withColumns(
        {
            name: expr
            for name, expr in zip(sort_cols, order)
            if not isinstance(expr, str)
        }
    )
    placeholders = _find_scattered_keys(keyed_df.select(*sort_cols), key).withColumn(
        "_is_placeholder", lit(True)
    )
    window = Window.partitionBy(*sort_cols).orderBy(
        "_is_placeholder", *[c for c in df.columns if c not in sort_cols]
    )
    dedup_cols = {
        "copies": _count_peer_rows(window),
        "is_contested": _has_conflicting_rows(window),
        "_is_first": row_number().over(window) == rank().over(window),
    }
    return (
        union_by_name([keyed_df, placeholders])
        .repartitionByRange(*sort_cols)
        .withColumns(dedup_cols)
        .where("_is_first AND _is_placeholder IS NULL")
        .select(*df.columns, "copies", "is_contested")
    )


def _find_scattered_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key also occurs with different values in the non-key columns."""
    non_key_cols = [name for name in df.columns if name not in key]
    if not non_key_cols:
        return df.limit(0)
    flagged = df.withColumn(
        "_is_apart",
        _has_conflicting_rows(Window.partitionBy(*key).orderBy(*non_key_cols)),
    )
    return checkpointed(flagged.where("_is_apart").drop("_is_apart"))


def _count_peer_rows(window: WindowSpec) -> Column:
    return count("*").over(window.rangeBetween(Window.currentRow, Window.currentRow))


def _has_conflicting_rows(window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count("*").over(unbounded_window) > _count_peer_rows(window)
