"""Incrementally update the stored sales fact and sales mart from order entry, without a full rebuild."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, left, length, lit, max_by, pmod, xxhash64

from starledger.concurrency import run_concurrently
from starledger.facts.sales import (
    REJECTED_ORDERS_TABLE,
    derive_sales_rows,
    screen_orders,
    widen_amount_columns,
)
from starledger.functions.numbers import money
from starledger.model import INTAKE, ORDERS
from starledger.operators.incremental import OrderTotals
from starledger.operators.joins import lookup_join, union_by_name
from starledger.operators.revisions import ACCEPTANCE_RULES
from starledger.session import estimate_task_count
from starledger.sources import filesystem
from starledger.sources.partitioned import PartitionedTable
from starledger.sources.tables import store_table, table_path, write_table
from starledger.sources.workspace import checkpointed, output_folder, stored
from starledger.star import Source, Star

# Ids that differ only in their last four characters hash to the same bucket, so one day's orders span few buckets.
NUM_BUCKETS = 256

_INITIAL_LOAD = "first-load"


def sales_fact_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert new and amended orders into a stored copy of the sales fact, created on the first run, and return it.

    An accepted order replaces all stored rows with the same id across all month partitions. `change_type` is relative
    to the initial load, so the upsert is idempotent.
    """
    star = Star.open(spark, source)
    folder = output_folder(spark, "sales-upsert", output)
    initial_sales = widen_amount_columns(star[ORDERS]).withColumn(
        "change_type", lit("unchanged")
    )
    target = PartitionedTable.open_or_create(
        f"{folder}/{ORDERS.name}", initial_sales, ORDERS.month
    )

    def ensure_initial_load() -> None:
        if _INITIAL_LOAD not in target.applied:
            target.replace([], initial_sales, _INITIAL_LOAD)

    def stage_changes() -> DataFrame:
        accepted, rejected = screen_orders(star)
        write_table(rejected, folder, REJECTED_ORDERS_TABLE)
        return stored(derive_sales_rows(star, accepted), "changes")

    _, changes = run_concurrently(spark, [ensure_initial_load, stage_changes])
    file_hash = xxhash64("_metadata.file_name").alias("file")
    row_locations = target.read().select(
        "order_id", ORDERS.month, "change_type", file_hash
    )
    replaced = stored(
        lookup_join(
            row_locations, changes.select("order_id"), ORDERS.key, "left_semi"
        ).distinct(),
        "replaced",
    )
    updated = replaced.where("change_type != 'inserted'").select(
        "order_id", lit("updated").alias("change_type")
    )
    changes = changes.join(updated.distinct(), "order_id", "left").fillna(
        "inserted", "change_type"
    )
    affected_months = target.months_of(union_by_name([replaced, changes]))
    merge_input = union_by_name(
        [
            target.read(affected_months).select("*", file_hash),
            replaced.withColumn("is_replaced", lit(True)),
            changes,
        ]
    )
    target.replace(affected_months, merge_input, "merge", _drop_replaced_rows)
    return target.read().select(
        "order_id",
        *ORDERS.dimensions.values(),
        "ordered_qty",
        "shipped_qty",
        "net_sales",
        "cogs",
        "gross_profit",
        "change_type",
    )


def _drop_replaced_rows(rows: DataFrame, month: str) -> DataFrame:
    """Sort by month and order id, and drop each `is_replaced` tombstone along with its order's rows in the same `file`.

    This shuffles full rows once, whereas a join would shuffle them by id and again by month for the write. Including
    `file` in the partition key limits skew from ids with many rows. New rows have a null `file` and are never dropped.
    """
    partition_columns = [month, "order_id", "file"]
    return (
        rows.repartitionByRange(estimate_task_count(rows), *partition_columns)
        .withColumn(
            "is_replaced",
            F.max("is_replaced").over(Window.partitionBy(*partition_columns)),
        )
        .where(isnull("is_replaced"))
        .drop("is_replaced", "file")
    )


def sales_mart_incremental_refresh(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Incrementally refresh the month-by-product sales mart from order entry, and return it.

    All unprocessed messages, including late arrivals, are applied in `deliveries` batches that cover equal intervals
    of `received_at`. Rerunning resumes an interrupted run, and a run with no new messages is a no-op.
    """
    folder = output_folder(spark, "sales-mart", output)
    applied_count = len(PartitionedTable(spark, folder).applied)
    pending = Star.open(spark, source)[INTAKE].drop("order_note")
    received_at = col("received_at")
    if applied_count:
        pending = checkpointed(_filter_new_revisions(pending, folder))

    start_time, end_time = pending.agg(F.min(received_at), F.max(received_at)).first()
    if start_time is None and not applied_count:
        update_sales_mart(pending, folder, "nothing-received")
    for batch_number in range(1, deliveries + 1) if start_time else ():
        cutoff = (
            start_time + (end_time - start_time) * batch_number / deliveries
        ).isoformat()
        update_sales_mart(
            pending.where(received_at <= _timestamp_literal(cutoff)),
            folder,
            f"{applied_count + batch_number}-through-{cutoff}",
        )
        pending = pending.where(received_at > _timestamp_literal(cutoff))
    return PartitionedTable(spark, folder).read()


def update_sales_mart(messages: DataFrame, folder: str, batch_id: str) -> None:
    """Apply a batch of order-entry messages to the sales mart, rewriting only the affected month partitions.

    An already applied `batch_id` is skipped, and messages replayed under a different id have no effect.
    """
    mart_spec = _sales_mart_spec()
    lines = mart_spec.lines(messages)
    table = PartitionedTable.open_or_create(
        folder, mart_spec.totals(lines.select("line.*")), "month_key"
    )
    if batch_id not in table.applied:
        changes = mart_spec.changes(_store_latest_revisions(lines, table))
        affected_months = table.months_of(changes)
        table.replace(
            affected_months,
            mart_spec.totals(
                union_by_name([table.read(affected_months), changes])
            ).where("order_lines > 0"),
            batch_id,
        )


def stored_revisions(
    table: PartitionedTable, like: DataFrame, buckets: Collection[int]
) -> DataFrame:
    """Read the revisions that the mart's applied batches stored in the given buckets, using the schema of `like`."""
    bucket_names = {f"bucket={bucket}" for bucket in buckets}
    folders = [
        table_path(f"{table.folder}/revisions", str(batch_index + 1))
        for batch_index in range(len(table.applied))
    ]
    paths = [
        f"{folder}/{name}"
        for folder in folders
        for name in bucket_names & {*filesystem.list_names(table.spark, folder)}
    ]
    return table.spark.read.schema(like.schema).parquet(
        *paths, recursiveFileLookup=True
    )


def _store_latest_revisions(lines: DataFrame, table: PartitionedTable) -> DataFrame:
    """Store and return each order's latest revision if newer than any stored one, with the line it supersedes."""
    affected_buckets = (
        {bucket for (bucket,) in lines.select(_order_id_bucket()).distinct().collect()}
        if table.applied
        else set()
    )
    existing_revisions = stored_revisions(table, lines, affected_buckets).join(
        lines.select("order_id").distinct(), "order_id", "left_semi"
    )
    latest_revisions = (
        union_by_name(
            [existing_revisions.withColumn("known_revision", col("revision")), lines]
        )
        .groupBy("order_id")
        .agg(
            F.max("revision").alias("revision"),
            max_by("line", "revision").alias("line"),
            F.max("known_revision").alias("known_revision"),
            max_by("line", "known_revision").alias("superseded"),
        )
        .where("revision IS DISTINCT FROM known_revision")
        .withColumn("bucket", _order_id_bucket())
    )
    return store_table(
        latest_revisions,
        f"{table.folder}/revisions",
        str(len(table.applied) + 1),
        "bucket",
    )


def _filter_new_revisions(messages: DataFrame, folder: str) -> DataFrame:
    """Return the messages whose revision is higher than any already applied for their order."""
    table = PartitionedTable(messages.sparkSession, folder)
    applied_revisions = stored_revisions(
        table, _sales_mart_spec().lines(messages), range(NUM_BUCKETS)
    )
    max_revisions = applied_revisions.groupBy("order_id").agg(
        F.max("revision").alias("known_revision")
    )
    joined = lookup_join(messages, max_revisions, ["order_id"], "left")
    return joined.where("known_revision IS NULL OR revision > known_revision").select(
        *messages.columns
    )


def _order_id_bucket() -> Column:
    return pmod(xxhash64(left("order_id", length("order_id") - 4)), lit(NUM_BUCKETS))


def _sales_mart_spec() -> OrderTotals:
    return OrderTotals(
        by={"product_key": col("product_key")},
        sums={
            "ordered_qty": col("ordered_qty"),
            "shipped_qty": col("shipped_qty"),
            "net_sales": col("net_sales"),
            "cogs": money(col("unit_cost") * col("ordered_qty")),
        },
        rules={**ACCEPTANCE_RULES, "no_product": "product_key IS NOT NULL"},
    )


def _timestamp_literal(iso_timestamp: str) -> Column:
    return lit(iso_timestamp).cast("timestamp_ntz")
