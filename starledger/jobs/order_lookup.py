"""An order store optimized for lookups by order id, month, product, channel or region.

Orders are stored once, partitioned by month and clustered. A narrow, sorted index table maps each value to the months
that contain it. Lookups use the index for partition pruning, then rely on Parquet row group skipping within each month.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from starledger.concurrency import run_concurrently
from starledger.functions.numbers import money
from starledger.model import ORDERS, PAYMENTS
from starledger.operators.joins import lookup_join, union_by_name
from starledger.sources import filesystem
from starledger.sources.clustering import ROWS_PER_GROUP, sorted_writer, store_clustered
from starledger.sources.tables import table_path
from starledger.sources.workspace import stored
from starledger.star import Source, Star

LOOKUP_COLUMNS = (*ORDERS.key, *ORDERS.dimensions.values())
# Maximum number of values per column to push down as an IN filter, which lets Parquet skip row groups.
MAX_LISTED_VALUES = 200

LookupValue = str | int | None
Keys = Mapping[str, LookupValue | Collection[LookupValue]]

_MONTH_INDEX_TABLE = "value_months"
# Spark's partition name for rows with a null month.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def fast_order_lookup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the order store and return orders sharing the largest order's id, month, product, channel or region.

    The first column, `lookup_column`, names the column that matched. The largest order has the highest net sales among
    orders with all five lookup columns non-null, with ties broken by those columns in ascending order. The result is
    empty if there is no such order.
    """
    star = Star.open(spark, source)
    store = star.output_folder("order-store", output)
    orders = store_orders(spark, star, store)
    complete_orders = orders.select("net_sales", *LOOKUP_COLUMNS).dropna()
    largest_order = complete_orders.orderBy(
        desc("net_sales"), *LOOKUP_COLUMNS
    ).first() or dict.fromkeys(LOOKUP_COLUMNS)
    matches = run_concurrently(
        spark,
        [
            partial(find_orders, spark, store, name, largest_order[name])
            for name in LOOKUP_COLUMNS
        ],
    )
    return union_by_name(
        df.select(lit(name).alias("lookup_column"), "*")
        for name, df in zip(LOOKUP_COLUMNS, matches)
    )


def store_orders(
    spark: SparkSession,
    source: Source,
    output: str,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Overwrite the order store in `output` with all order rows, unmodified, and return the stored orders."""
    star = Star.open(spark, source)
    store = star.output_folder("order-store", output)
    # Clear the index first so that an interrupted run cannot leave a stale index alongside the new orders.
    _write_month_index(star[ORDERS].limit(0), store, rows_per_group)
    orders = store_clustered(star[ORDERS], store, ORDERS, rows_per_group)
    _write_month_index(orders, store, rows_per_group)
    return orders


def find_orders(
    spark: SparkSession, store: str, column: str, value: str | int | None
) -> DataFrame:
    """Return the orders where the given lookup column equals `value`, reading only from the order store.

    Id matching is case- and whitespace-sensitive, and null matches nothing.
    """
    return select_orders(spark, store, {column: value})


def select_orders(spark: SparkSession, store: str, where: Keys) -> DataFrame:
    """Return the stored orders matching every filter in `where`, which maps lookup columns to one or more values.

    Only month partitions with a match for every column are read. Values are matched as in `find_orders`.
    """
    _require_lookup_columns(where)
    months = _list_month_partitions(spark, store)
    conditions = []
    for column, filter_value in where.items():
        values = (
            filter_value
            if isinstance(filter_value, Collection)
            and not isinstance(filter_value, str)
            else [filter_value]
        )
        literals = [
            lit(str(value)).try_cast(ORDERS.columns[column])
            for value in values
            if value is not None
        ]
        is_match = col("value").isin([value.cast("string") for value in literals])
        months = _prune_month_partitions(
            spark, store, months, column, lambda index_df: index_df.where(is_match)
        )
        conditions.append(col(column).isin(literals))
    return _read_months(spark, store, months, conditions)


def match_orders(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Return the stored orders that match a row of `keys` on all its columns, which must be lookup columns.

    `keys` can be any size. Duplicate keys do not duplicate orders, and keys containing a null match nothing.
    """
    _require_lookup_columns(keys.columns)
    months = _list_month_partitions(spark, store)
    conditions = []
    typed_columns = [
        col(name).cast("string").try_cast(ORDERS.columns[name]).alias(name)
        for name in keys.columns
    ]
    keys = stored(keys.select(*typed_columns).dropna().distinct(), "keys")
    for column in keys.columns:
        values = keys.select(col(column).alias("value")).distinct()
        string_values = values.select(col("value").cast("string"))
        months = _prune_month_partitions(
            spark,
            store,
            months,
            column,
            lambda index_df: index_df.join(string_values, "value", "left_semi"),
        )
        if len(value_rows := values.take(MAX_LISTED_VALUES + 1)) <= MAX_LISTED_VALUES:
            conditions.append(col(column).isin([value for (value,) in value_rows]))
    return lookup_join(
        _read_months(spark, store, months, conditions), keys, keys.columns
    ).select(*ORDERS.columns)


def refunded_orders(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Return the lines of orders that have refunds or returned payments, along with each order's refund totals.

    Orders are looked up in `store`, or in a new store built from the source if none is given. Ids must match exactly,
    payments are deduplicated, and the order-level totals are repeated on every line of the order.
    """
    star = Star.open(spark, source)
    if store is None:
        store = star.output_folder("order-store", None)
        store_orders(spark, star, store)
    refunds_by_order = star.once(PAYMENTS).where("amount < 0").groupBy("order_id")
    totals = refunds_by_order.agg(
        count("*").alias("refund_count"),
        money(-F.sum("amount")).alias("refunded_amount"),
        F.max("paid_date").alias("last_refund_date"),
    )
    refunds = stored(totals, "refunds")
    lines = match_orders(spark, store, refunds.select("order_id"))
    output_columns = [
        "order_date",
        "product_key",
        "channel_key",
        "region_key",
        "order_status",
        "on_time_flag",
        "net_sales",
    ]
    return lookup_join(lines.select("order_id", *output_columns), refunds, ["order_id"])


def _require_lookup_columns(columns: Iterable[str]) -> None:
    if unsupported := [name for name in columns if name not in LOOKUP_COLUMNS]:
        raise ValueError(
            f"Orders cannot be looked up by {', '.join(unsupported)}; choose from {', '.join(LOOKUP_COLUMNS)}"
        )


def _list_month_partitions(spark: SparkSession, store: str) -> set[str]:
    """Return the partition directory names of the orders table."""
    folder = table_path(str(store), ORDERS.name)
    if not _has_success_marker(spark, folder):
        raise FileNotFoundError(f"{store} holds no finished order store")
    return {
        name
        for name in filesystem.list_names(spark, folder)
        if name.startswith(f"{ORDERS.month}=")
    }


def _prune_month_partitions(
    spark: SparkSession,
    store: str,
    months: set[str],
    column: str,
    sought: Callable[[DataFrame], DataFrame],
) -> set[str]:
    """Return the months whose index entries for `column` pass the `sought` filter, or all if no index is available."""
    index_path = table_path(str(store), _MONTH_INDEX_TABLE)
    if not (
        months
        and _has_success_marker(spark, index_path)
        and filesystem.exists(spark, f"{index_path}/lookup_column={column}")
    ):
        return months
    index_df = spark.read.schema("value string, month long").parquet(
        f"{index_path}/lookup_column={column}"
    )
    matching_months = sought(index_df).select("month").distinct().collect()
    return months & {
        f"{ORDERS.month}={_NULL_PARTITION if month is None else month}"
        for (month,) in matching_months
    }


def _read_months(
    spark: SparkSession, store: str, months: set[str], conditions: Iterable[Column]
) -> DataFrame:
    folder = table_path(str(store), ORDERS.name)
    reader = spark.read.schema(ORDERS.schema).option("basePath", folder)
    orders = reader.parquet(*[f"{folder}/{month}" for month in sorted(months)])
    return reduce(lambda df, condition: df.where(condition), conditions, orders).select(
        *ORDERS.columns
    )


def _write_month_index(orders: DataFrame, store: str, rows_per_group: int) -> None:
    string_values = orders.select(
        col(ORDERS.month).alias("month"),
        *[col(name).cast("string") for name in LOOKUP_COLUMNS],
    )
    index_df = (
        string_values.unpivot("month", list(LOOKUP_COLUMNS), "lookup_column", "value")
        .dropna(subset="value")
        .distinct()
    )
    writer = sorted_writer(
        index_df, ["lookup_column", "value"], rows_per_group
    ).partitionBy("lookup_column")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path(store, _MONTH_INDEX_TABLE)
    )


def _has_success_marker(spark: SparkSession, table: str) -> bool:
    return filesystem.exists(spark, f"{table}/_SUCCESS")
