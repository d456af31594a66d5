"""Entry point for running a streaming job by name from the command line or a scheduler."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger.model import INTAKE, INVENTORY, LEDGER
from starledger.star import Source, Star
from starledger.streaming.cash import load_ledger_files, track_cash_position
from starledger.streaming.orders import (
    track_channel_sales,
    track_intake_windows,
    track_order_state,
)
from starledger.streaming.runner import (
    read_table_stream,
    read_current_table,
    await_all_terminations,
)
from starledger.streaming.sinks import RETAINED_BATCHES
from starledger.streaming.stock import track_stock_alerts


def follow(
    spark: SparkSession,
    source: Source,
    stream: str,
    landing: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    kept_batches: int = RETAINED_BATCHES,
) -> DataFrame:
    """Run a stream over a landing folder and return its output table once all available files are processed.

    `stream` is order_state, channel_sales, intake_windows, stock_alerts or cash_position for Parquet files, or
    ledger_files for CSV files. `source` holds the dimension tables. With a trigger interval in `every`, the stream runs
    until it is stopped. For streams that write a full snapshot per batch, a run retains its last `kept_batches`.
    """
    if stream == "ledger_files":
        await_all_terminations(
            *load_ledger_files(spark, landing, output, every, files_per_batch)
        )
        return Star(spark, output)[LEDGER]

    star = Star.open(spark, source)
    streams = {
        "order_state": (INTAKE, track_order_state),
        "channel_sales": (
            INTAKE,
            partial(track_channel_sales, star=star, kept_batches=kept_batches),
        ),
        "intake_windows": (
            INTAKE,
            partial(track_intake_windows, star=star, kept_batches=kept_batches),
        ),
        "stock_alerts": (
            INVENTORY,
            partial(track_stock_alerts, kept_batches=kept_batches),
        ),
        "cash_position": (
            LEDGER,
            partial(track_cash_position, star=star, kept_batches=kept_batches),
        ),
    }
    if stream not in streams:
        raise ValueError(
            f"Unknown stream {stream}; choose from {', '.join(streams)} or ledger_files"
        )
    table, start_query = streams[stream]
    await_all_terminations(
        start_query(
            read_table_stream(spark, landing, table, files_per_batch),
            output=output,
            every=every,
        )
    )
    return read_current_table(spark, output)
