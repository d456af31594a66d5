"""Join helpers that check table size before broadcasting and salt hot keys to mitigate skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starledger.functions.numbers import or_zero
from starledger.session import shuffle_partitions
from starledger.sources.workspace import checkpointed

# Maximum size for broadcasting a short list, such as the calendar, to every task.
SHORT_LIST_BYTES = 4 * 1024 * 1024
# Maximum number of salt buckets per hot key. The matching lookup row is replicated once per bucket.
MAX_SALTS = 2000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(keys: Sequence[str], dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge DataFrames that each have one row per key, keeping the keys from all inputs.

    Equivalent to a null-safe full outer join of any number of DataFrames in a single shuffle.
    With no keys, it merges single-row DataFrames.
    """
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )


def join_totals_to_spine(
    spine: DataFrame, keys: Sequence[str], *totals: DataFrame
) -> DataFrame:
    """Left-join totals to the spine, defaulting to 0. Each `totals` input has one row per key, so none fans out."""
    joined = reduce(lambda acc, df: acc.join(df, list(keys), "left"), totals, spine)
    return joined.withColumns(
        {
            name: or_zero(name)
            for df in totals
            for name in df.columns
            if name not in keys
        }
    )


def enable_exchange_reuse(totals: DataFrame) -> DataFrame:
    """Let all branches of a query reuse the shuffle exchange of `totals`, without triggering a job.

    Column pruning and predicate pushdown would otherwise give each branch its own scan. A generator blocks both.
    """
    return totals.select(inline(array(struct(*totals.columns))))


def cross_join_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Cross join `rows` with a list of members, such as the months.

    A short list is broadcast, so `rows` is not shuffled. A long one is hash-bucketed, with `rows` replicated per bucket.
    """
    members, can_broadcast = _check_broadcast_size(members, SHORT_LIST_BYTES)
    if can_broadcast:
        return rows.select(
            "*", inline(members.agg(collect_list(struct(*members.columns))).scalar())
        )
    num_buckets = shuffle_partitions(rows.sparkSession)
    bucketed = members.withColumn(
        "_block", pmod(F.hash(*members.columns), lit(num_buckets))
    )
    replicated = rows.withColumn(
        "_block", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return replicated.join(bucketed, "_block").drop("_block")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table that has one row per key.

    The lookup table is broadcast if it fits within `broadcast_bytes`, which defaults to the session's threshold.
    Otherwise both sides are shuffled, with hot keys salted across multiple tasks.
    """
    lookup, is_small = _check_broadcast_size(
        lookup, broadcast_bytes or _broadcast_threshold(lookup)
    )
    return (
        rows.join(broadcast(lookup), list(keys), how)
        if is_small
        else _salted_join(rows, lookup, keys, how)
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys by source partition ID to keep their rows distributed.

    A key is hot if its rows alone would fill half a partition. A single pass over the key columns finds every
    hot key and returns at most twice as many candidates as there are partitions.
    """
    num_salts = min(shuffle_partitions(rows.sparkSession), MAX_SALTS)
    lookup = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    key_hash = xxhash64(*keys)
    hot_hashes = (
        rows.select(key_hash.alias("digest"))
        .freqItems(["digest"], support=0.5 / num_salts)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    salted = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _check_broadcast_size(df: DataFrame, max_bytes: int) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it fits within `max_bytes`.

    Spark greatly overestimates the size of filtered or aggregated data. If the estimate exceeds the limit, the
    DataFrame is checkpointed and measured, and the checkpoint is returned to avoid recomputation.
    """
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= max_bytes
    ):
        return df, True
    df = checkpointed(df)
    row_bytes = octet_length(struct(*df.columns).cast("string")) + 8 * len(df.columns)
    return df, df.agg(or_zero(F.sum(row_bytes))).first()[0] <= max_bytes
