"""Streaming jobs over order intake. Final results do not depend on arrival order, duplicates or batch boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    from_json,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starledger.facts.sales import on_time_flag
from starledger.functions.labels import fill_unmapped
from starledger.functions.numbers import or_zero, ratio
from starledger.model import UNMAPPED
from starledger.operators.incremental import OrderTotals
from starledger.operators.joins import union_by_name
from starledger.operators.revisions import ACCEPTANCE_RULES
from starledger.star import Star
from starledger.streaming.runner import (
    deduplicate_stream,
    start,
    deduplicate_within_partitions,
)
from starledger.streaming.sinks import (
    RETAINED_BATCHES,
    build_running_totals_writer,
    build_upsert_writer,
)

LATE_AFTER_DAYS = 7

# Number of hash shards for order state in the channel sales stream. Changing it invalidates existing checkpoints.
_NUM_SHARDS = 4096

_STATE_COLUMNS = (
    "revision",
    "order_date",
    "product_key",
    "channel_key",
    "region_key",
    "ordered_qty",
    "net_sales",
    "shipped_qty",
    "shipped_date",
    "order_note",
)


def track_order_state(
    messages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per order with its latest revision, revision count, and first and last arrival times.

    Each revision is tracked under its own state key, so an order's state stays small however often it is revised.
    """
    revisions_df = messages.select("order_id", col("revision").alias("new_revision"))
    updates_df = union_by_name(
        [messages, deduplicate_stream(revisions_df, revisions_df.columns)]
    )
    orders_df = updates_df.groupBy("order_id").agg(
        max_by(struct(*_STATE_COLUMNS), "revision").alias("latest"),
        count("new_revision").cast("int").alias("revisions_seen"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    state_df = orders_df.select(
        "order_id",
        "latest.*",
        "revisions_seen",
        "first_received_at",
        "last_received_at",
    )
    return start(build_upsert_writer(state_df, output), output, every)


def track_channel_sales(
    messages: DataFrame,
    star: Star,
    output: str,
    every: str | None = None,
    kept_batches: int = RETAINED_BATCHES,
) -> StreamingQuery:
    """Maintain sales and service KPIs by month and channel. A new revision retracts the previous one's values."""
    kpis = OrderTotals(
        by={"channel_name": fill_unmapped("channel_name")},
        sums={
            "net_sales": col("net_sales"),
            "ordered_qty": col("ordered_qty"),
            "shipped_qty": col("shipped_qty"),
            "on_time_lines": on_time_flag(),
        },
        rules=ACCEPTANCE_RULES,
    )

    def add_rates(totals_df: DataFrame) -> DataFrame:
        rates = {
            "fill_rate": ("shipped_qty", "ordered_qty"),
            "on_time_order_rate": ("on_time_lines", "order_lines"),
        }
        return totals_df.where("order_lines > 0").withColumns(
            {name: ratio(*operands) for name, operands in rates.items()}
        )

    changes_df = kpis.changes(
        _track_latest_revisions(
            kpis.lines(star.label(messages, "channel_name", how="left"))
        )
    )
    return start(
        build_running_totals_writer(
            changes_df, output, kpis.key, kpis.totals, kept_batches, add_rates
        ),
        output,
        every,
    )


def _track_latest_revisions(lines_df: DataFrame) -> DataFrame:
    """Emit the new `line` and the `superseded` line whenever an order's highest revision increases.

    An order's state is its highest revision and that revision's line. Spark calls Python once per grouping key, which
    costs far more than processing one order, so orders are hashed into shards. Each shard stores any number of
    orders as one compressed Arrow table, and a batch deserializes only the shards that its orders hash to.
    """
    schema = pa.schema(
        {
            "order_id": pa.large_string(),
            "revision": pa.int32(),
            "line": pa.large_string(),
        }
    )

    def update_shard_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_table = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else schema.empty_table()
        )
        incoming_tables = [
            pa.table([pdf[name].to_numpy() for name in schema.names], schema=schema)
            for pdf in pdfs
        ]
        combined = pa.concat_tables([state_table, *incoming_tables])
        # Identify each order by the index of its first row, which is its state row if it has one. That row also wins ties.
        first_indices = pc.index_in(
            combined["order_id"], combined["order_id"]
        ).to_numpy()
        sorted_indices = pc.sort_indices(
            combined, [("revision", "descending")]
        ).to_numpy()
        order_indices, ranks = np.unique(
            first_indices[sorted_indices], return_index=True
        )
        latest = combined.take(sorted_indices[ranks])
        is_updated = sorted_indices[ranks] >= len(state_table)
        if is_updated.any():
            buffer = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(buffer, schema, options=options) as writer:
                writer.write_table(latest)
            state.update((buffer.getvalue().to_pybytes(),))
            superseded = state_table["line"].take(
                pa.array(order_indices, mask=order_indices >= len(state_table))
            )
            output_columns = {"line": latest["line"], "superseded": superseded}
            yield pd.DataFrame(
                {
                    name: values.filter(is_updated).to_numpy()
                    for name, values in output_columns.items()
                },
                dtype=object,
            )

    # Serialize lines as JSON so any schema round-trips through pandas and the state store without losing precision.
    serialized_df = deduplicate_within_partitions(
        lines_df.dropna(subset="revision").withColumn("line", to_json("line")),
        ["order_id"],
        "revision",
    )
    shards = serialized_df.withColumn(
        "shard", pmod(xxhash64("order_id"), lit(_NUM_SHARDS))
    ).groupBy("shard")
    updates_df = shards.applyInPandasWithState(
        update_shard_state,
        "line string, superseded string",
        "orders binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.select(
        *[
            from_json(name, lines_df.schema["line"].dataType).alias(name)
            for name in updates_df.columns
        ]
    )


def track_intake_windows(
    messages: DataFrame,
    star: Star,
    output: str,
    every: str | None = None,
    window_days: int = 7,
    kept_batches: int = RETAINED_BATCHES,
) -> StreamingQuery:
    """Maintain new-order totals by region over order-date windows that slide by one day, including late arrivals."""
    is_late = datediff("received_at", "order_date") > LATE_AFTER_DAYS
    first_revisions_df = messages.where(col("revision") == 1).select(
        "order_id",
        "order_date",
        "region_key",
        "ordered_qty",
        "net_sales",
        is_late.alias("is_late"),
    )
    key_cols = ["window_start", "window_end", "region_name"]

    def aggregate_windows(orders_df: DataFrame) -> DataFrame:
        return (
            star.label(orders_df, "region_name", how="left")
            .fillna(UNMAPPED, "region_name")
            .withColumn(
                "window_start",
                explode(
                    sequence(date_sub("order_date", window_days - 1), "order_date")
                ),
            )
            .withColumn("window_end", date_add("window_start", window_days - 1))
            .groupBy(*key_cols)
            .agg(
                count("*").alias("new_orders"),
                or_zero(F.sum("ordered_qty")).alias("ordered_qty"),
                or_zero(F.sum("net_sales")).alias("net_sales"),
                count_if("is_late").alias("late_orders"),
            )
        )

    new_orders_df = deduplicate_stream(first_revisions_df, ["order_id"])
    return start(
        build_running_totals_writer(
            new_orders_df, output, key_cols, aggregate_windows, kept_batches
        ),
        output,
        every,
    )
