"""Streaming jobs that ingest ledger files and maintain the cash position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, when
from pyspark.sql.streaming import StreamingQuery

from starledger.functions.labels import THRESHOLDS, Thresholds, cash_risk_band
from starledger.model import CALENDAR, LEDGER
from starledger.operators.joins import join_totals_to_spine
from starledger.reports.kpis import CASH_TOTALS
from starledger.reports.totals import aggregates, closing_cash
from starledger.sources.csv_load import select_valid_rows, parse_records
from starledger.sources.tables import table_path
from starledger.star import Star
from starledger.streaming.files import (
    build_audit_writer,
    read_line_stream,
    watch_for_hidden_files,
)
from starledger.streaming.runner import deduplicate_stream, start
from starledger.streaming.sinks import (
    RETAINED_BATCHES,
    build_running_totals_writer,
    build_append_writer,
)


def track_cash_position(
    entries: DataFrame,
    star: Star,
    output: str,
    every: str | None = None,
    thresholds: Thresholds = THRESHOLDS,
    kept_batches: int = RETAINED_BATCHES,
) -> StreamingQuery:
    """Maintain monthly cash flows, closing cash and risk band from deduplicated ledger entries.

    A late entry restates all later months, so each batch rewrites the full table, which has one row per month.
    """
    valid_df = star.known(entries, CALENDAR).select(
        *LEDGER.key, "date_key", "flow_direction", "amount", "signed_amount"
    )

    def aggregate_cash_flows(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("date_key").agg(
            *aggregates(LEDGER, "entry_count", *CASH_TOTALS)
        )

    def compute_cash_position(monthly_totals_df: DataFrame) -> DataFrame:
        return (
            join_totals_to_spine(
                star[CALENDAR].select("date_key"), ["date_key"], monthly_totals_df
            )
            .select("*", closing_cash("date_key"))
            .withColumn("cash_risk_band", cash_risk_band("closing_cash", thresholds))
        )

    deduped_df = deduplicate_stream(valid_df, LEDGER.key)
    return start(
        build_running_totals_writer(
            deduped_df,
            output,
            ["date_key"],
            aggregate_cash_flows,
            kept_batches,
            compute_cash_position,
        ),
        output,
        every,
    )


def load_ledger_files(
    spark: SparkSession,
    landing: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append new, deduplicated records from the landing CSV files to the ledger table in `output`.

    A second stream quarantines malformed lines under `rejected/`. Hidden files, such as `_b.csv`, are also loaded
    and are listed in `hidden_files`, with a reason for any that are skipped. Use `audit_stream` to reconcile all files.
    """
    records_df = parse_records(
        read_line_stream(spark, landing, output, files_per_batch), LEDGER
    )
    reject_reason = coalesce("reason", when(isnull("cashflow_id"), "no cashflow_id"))
    records_df = records_df.withColumn("reason", reject_reason)
    valid_df = select_valid_rows(records_df, LEDGER)
    ledger_path, rejects_path = (
        table_path(folder, LEDGER.name) for folder in (output, f"{output}/rejected")
    )
    return [
        start(
            build_append_writer(
                deduplicate_stream(valid_df, valid_df.columns), ledger_path
            ),
            ledger_path,
            every,
        ),
        start(
            build_audit_writer(records_df, rejects_path, output), rejects_path, every
        ),
        *([watch_for_hidden_files(spark, landing, output, every)] if every else []),
    ]
