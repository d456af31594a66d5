"""Running sums, row numbers and ranks over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the rows into slices of
roughly equal size, regardless of group skew. Slice bounds are precomputed, so each row is assigned its slice up front
and one shuffle serves both the repartition and the window. Each slice then receives an offset from the preceding
slices. Only groups that span a boundary need one, so there are at most two offset rows per slice, which makes
them safe to broadcast.

All sort orders are ascending with nulls first; use `descending_sort_keys` for the reverse.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    from_json,
    get,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starledger.functions.numbers import ColumnOrName, column, indicator, or_zero
from starledger.session import shuffle_partitions
from starledger.sources.workspace import checkpointed, stored

# A single task sorts this many sampled keys per slice to compute the bounds, which are then sent to every task.
SAMPLES_PER_SLICE, MAX_SLICES = 100, 20_000
# When adaptive partition coalescing is enabled, inputs of up to this many rows are not worth splitting.
ROWS_PER_SLICE = 250_000


def descending_sort_keys(numeric_col: ColumnOrName) -> list[Column]:
    """Return sort keys that order a numeric column descending, with nulls last."""
    return [isnull(numeric_col), -column(numeric_col)]


def running_sum(value: ColumnOrName, window: WindowSpec) -> Column:
    """Sum the current and all preceding rows of a window. Use for groups known to be small, such as periods."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def exclusive_running_sum(value: ColumnOrName, window: WindowSpec) -> Column:
    """Sum the strictly preceding rows of a window, returning 0 for the first row."""
    return or_zero(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)))


def with_running_sums(
    rows: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[ColumnOrName],
    before: Mapping[str, ColumnOrName],
    overall: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add per-group sums: exclusive running sums for `before` and group totals for `overall`.

    Both map an output column name to the value to sum. Nulls are ignored, and ties are ordered arbitrarily.
    """
    overall = overall or {}
    by_slice = Window.partitionBy(*by, "_slice")
    by_group = Window.partitionBy(*by)
    local = {
        name: exclusive_running_sum(value, by_slice.orderBy(*order, "_row"))
        for name, value in before.items()
    }
    local |= {
        name: or_zero(F.sum(value).over(by_slice)) for name, value in overall.items()
    }
    sliced = _assign_slices(rows, by, order)
    if "_is_cut" not in sliced.columns:
        return sliced.withColumns(local).select(*rows.columns, *local)

    sums = [
        or_zero(F.sum(value)).alias(name)
        for name, value in {**before, **overall}.items()
    ]
    offsets = {
        name: exclusive_running_sum(name, by_group.orderBy("_slice")) for name in before
    }
    offsets |= {name: F.sum(name).over(by_group) - col(name) for name in overall}
    joined = _with_carry(
        _repartition_by_slice(sliced).withColumns(local),
        by,
        _pieces(sliced, by).agg(*sums),
        offsets,
    )
    return joined.select(
        *rows.columns,
        *[(col(name) + or_zero(f"_carry.{name}")).alias(name) for name in local],
    )


def with_row_number(
    rows: DataFrame, *, by: Sequence[str] = (), order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group."""
    numbered = with_running_sums(rows, by=by, order=order, before={"position": lit(1)})
    return numbered.withColumn("position", col("position") + 1)


def with_rank(
    rows: DataFrame,
    *,
    by: Sequence[str] = (),
    highest: str,
    then: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Add `rank`, ordering by `highest` descending with nulls last, then by the `then` columns ascending.

    Tied rows share a rank and leave a gap after it unless `dense` is set. Any number of rows may tie.
    """
    order = [*descending_sort_keys(highest), *then]
    local_rank = (dense_rank() if dense else F.rank()).over(
        Window.partitionBy(*by, "_slice").orderBy(*order)
    )
    sliced = _assign_slices(rows, by, order)
    if "_is_cut" not in sliced.columns:
        return sliced.select(*rows.columns, local_rank.cast("long").alias("rank"))
    sliced = checkpointed(_repartition_by_slice(sliced).withColumn("rank", local_rank))

    rank_key = struct(highest, *then)
    slice_stats = _pieces(sliced, by).agg(
        count("*").alias("_rows"),
        F.max("rank").alias("_last_rank"),
        min_by(rank_key, "rank").alias("_first"),
        max_by(rank_key, "rank").alias("_last"),
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    continues_tie = lag("_last").over(group_window) == col("_first")
    if dense:
        offset = exclusive_running_sum("_last_rank", group_window) - running_sum(
            indicator(continues_tie), group_window
        )
        tie_offset = lit(0)
    else:
        tie_window = Window.partitionBy(*by, "_last").orderBy("_slice")
        slice_stats = slice_stats.withColumn(
            "_tied", running_sum(col("_rows") - col("_last_rank") + 1, tie_window)
        )
        offset = exclusive_running_sum("_rows", group_window)
        tie_offset = when(continues_tie, lag("_tied").over(group_window))
    joined = _with_carry(
        sliced, by, slice_stats, {"ahead": offset, "tied_ahead": tie_offset}
    )
    rank = (
        col("rank")
        + or_zero("_carry.ahead")
        - or_zero(when(col("rank") == 1, col("_carry.tied_ahead")))
    )
    return joined.select(*rows.columns, rank.alias("rank"))


def _assign_slices(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Materialize the rows and add `_slice`. With multiple slices, `_is_cut` flags groups that may span a boundary.

    The sort key ends with a unique row ID, so a boundary can fall between tied rows.
    """
    stored_df = stored(
        rows.withColumn("_row", monotonically_increasing_id()), "unsorted"
    )
    row_count = stored_df.count()
    spark = rows.sparkSession
    coalesce_enabled = (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    )
    target_slices = math.ceil(
        row_count / (ROWS_PER_SLICE if coalesce_enabled else SAMPLES_PER_SLICE)
    )
    num_slices = min(target_slices, shuffle_partitions(spark), MAX_SLICES)
    if num_slices <= 1:
        return stored_df.withColumn("_slice", lit(0))

    group_key = struct(lit(0), *by)
    sort_cols = [
        column(sort_col).alias(f"term_{i}") for i, sort_col in enumerate(order)
    ]
    key = struct(group_key.alias("group"), *sort_cols, "_row").alias("_key")
    sample = stored_df.where(
        pmod(xxhash64("_row"), lit(row_count)) < num_slices * SAMPLES_PER_SLICE
    )
    bounds = _compute_slice_bounds(sample.select(key))
    key_type = sample.select(key).schema.toNullable()["_key"].dataType

    def to_array_literal(json_keys: list[str]) -> Column:
        return from_json(lit(f"[{','.join(json_keys)}]"), ArrayType(key_type))

    # Binary search, unrolled into one projection per step. A higher-order function would be interpreted and far slower.
    sliced = stored_df.withColumns({"_key": key.cast(key_type), "_slice": lit(0)})
    slice_id = col("_slice")
    for step in (1 << bit for bit in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = get(
            to_array_literal(bounds[step - 1 :: 2 * step]), slice_id
        ) < col("_key")
        sliced = sliced.withColumn(
            "_slice", 2 * slice_id + when(exceeds_bound, 1).otherwise(0)
        )
    # The generator blocks predicate pushdown, which would otherwise inline the whole search into downstream filters.
    sliced = sliced.drop("_key").withColumn("_slice", explode(array(slice_id)))
    at_lower, at_upper = (
        get(to_array_literal(bounds)["group"], slice_id + i).eqNullSafe(group_key)
        for i in (-1, 0)
    )
    return sliced.withColumn("_is_cut", at_lower | at_upper)


def _compute_slice_bounds(sample: DataFrame) -> list[str]:
    """Return each slice's upper bound in a sample as JSON. JSON may round keys, so they are sorted after parsing."""
    sorted_df = (
        sample.repartition(1)
        .sortWithinPartitions("_key")
        .withColumn("place", monotonically_increasing_id())
    )
    bounds = sorted_df.where((col("place") + 1) % SAMPLES_PER_SLICE == 0)
    parsed_key = from_json(to_json("_key"), sample.schema["_key"].dataType)
    return bounds.agg(
        transform(sort_array(collect_list(parsed_key)), lambda key: to_json(key))
    ).first()[0]


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    return sliced.repartitionById(
        min(shuffle_partitions(sliced.sparkSession), MAX_SLICES), "_slice"
    )


def _pieces(sliced: DataFrame, by: Sequence[str]) -> GroupedData:
    return sliced.where("_is_cut").groupBy(*by, "_slice")


def _with_carry(
    sliced: DataFrame,
    by: Sequence[str],
    pieces: DataFrame,
    offsets: Mapping[str, Column],
) -> DataFrame:
    """Add `_carry`, the `offsets` evaluated over `pieces` (one row per boundary group and slice); null elsewhere."""
    join_key = struct(*by, "_slice").alias("_piece")
    carry = pieces.select(
        join_key,
        struct(*[value.alias(name) for name, value in offsets.items()]).alias("_carry"),
    )
    return sliced.select("*", join_key).join(broadcast(carry), "_piece", "left")
