"""Cluster fact tables in Parquet so that a filter on any key can skip most of the data.

Within a month, rows are Z-ordered by the fact's other dimension keys. Each row group and page then covers a narrow
range of every key, which Parquet records in its min/max statistics. IDs do not follow this order, and a rare product
falls within many ranges, so those columns get Bloom filters. Any Parquet reader benefits, and no maintenance is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, percentile_approx, spark_partition_id

from starledger.model import PRODUCTS, Table
from starledger.sources.tables import read_table, table_path

# A row group is the smallest unit that Bloom filters or dictionaries can skip. Statistics can skip individual pages.
ROWS_PER_GROUP = 100_000
_PAGES_PER_GROUP = 10
# For Z-ordering, each dimension is split into 2 ** _RANGE_BITS buckets with roughly equal row counts.
_RANGE_BITS = 5


def store_clustered(
    rows: DataFrame,
    folder: str,
    fact: Table,
    rows_per_group: int = ROWS_PER_GROUP,
    ranged_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Overwrite a fact table in `folder` with `rows`, clustered and partitioned by month, and read it back."""
    writer = clustered_writer(rows, fact, rows_per_group, ranged_by).partitionBy(
        fact.month
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path(folder, fact.name)
    )
    return read_table(rows.sparkSession, folder, fact)


def clustered_writer(
    rows: DataFrame,
    fact: Table,
    rows_per_group: int = ROWS_PER_GROUP,
    ranged_by: Sequence[Column | str] = (),
) -> DataFrameWriter:
    """Return a writer that sorts by month and Z-order. `rows` is scanned more than once, so materialise it first.

    If `rows` is already range-partitioned by a `cluster_order`, pass that order as `ranged_by` to skip the shuffle.
    """
    bloom_options = {
        f"parquet.bloom.filter.enabled#{name}": True for name in _lookup_columns(fact)
    }
    # Adaptive sizing picks the smallest filter with a 1% false positive rate, which takes under four bytes per row.
    sizing = {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 * rows_per_group,
    }
    sort_keys = ranged_by or cluster_order(rows, fact)
    return sorted_writer(
        rows, sort_keys, rows_per_group, is_ranged=bool(ranged_by)
    ).options(**bloom_options, **sizing)


def cluster_order(rows: DataFrame, fact: Table) -> list[Column | str]:
    """Return the sort keys for a fact table: month, Z-order value, product key and primary key."""
    dimension_keys = [name for name in fact.dimensions.values() if name != fact.month]
    z_order_cols = [z_order(rows, dimension_keys)] if len(dimension_keys) > 1 else []
    return [fact.month, *z_order_cols, *_lookup_columns(fact)]


def _lookup_columns(fact: Table) -> list[str]:
    return [
        name
        for name in dict.fromkeys(PRODUCTS.key + fact.key)
        if name in fact.columns and name != fact.month
    ]


def sorted_writer(
    rows: DataFrame,
    sort_keys: Sequence[Column | str],
    rows_per_group: int,
    is_ranged: bool = False,
) -> DataFrameWriter:
    """Return a writer that sorts rows globally across files. Rows with equal keys can span files, which limits skew."""
    if not is_ranged:
        rows = (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*sort_keys, "_origin")
            .drop("_origin")
        )
    row_limits = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.page.row.count.limit": max(rows_per_group // _PAGES_PER_GROUP, 1),
    }
    return rows.sortWithinPartitions(*sort_keys).write.options(**row_limits)


def z_order(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Compute a row's Z-order value by bucketing its integer keys and interleaving the bits of the bucket indexes.

    Bucket boundaries are quantiles, so hot keys and outliers do not crowd the other values into a few buckets. Nulls go
    in the last bucket.
    """
    num_buckets = 1 << _RANGE_BITS
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = rows.agg(
        *[percentile_approx(key, quantiles, 10 * num_buckets) for key in keys]
    ).first()
    spread_bits = [
        sum((i >> bit & 1) << bit * len(keys) for bit in range(_RANGE_BITS))
        for i in range(num_buckets)
    ]

    def build_case_expr(key: str, upper_bounds: list[int] | None, shift: int) -> str:
        cases = (
            f"WHEN {key} <= {bound} THEN {bits << shift}"
            for bound, bits in zip(upper_bounds or [0], spread_bits)
        )
        return f"CASE {' '.join(cases)} ELSE {spread_bits[-1] << shift} END"

    return expr(
        " + ".join(map(build_case_expr, keys, boundaries, reversed(range(len(keys)))))
    )
