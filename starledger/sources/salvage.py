"""Reprocess the lines that a load rejected, using the sender's formatting conventions.

A load accepts only ISO dates and plain numbers, so that it never has to guess a format. Once the sender's conventions
are known, only the rejected lines are parsed again, and the original delivery is left untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    replace,
    size,
    trim,
    try_to_timestamp,
    when,
)

from starledger.concurrency import run_concurrently
from starledger.functions.cells import cast_cell
from starledger.model import STAR_TABLES, Table
from starledger.operators.joins import union_by_name
from starledger.sources.csv_load import parse_cells
from starledger.sources.tables import write_table
from starledger.sources.workspace import stored
from starledger.star import Star

_GROUPED_NUMBER_PATTERN = r"^-?[1-9][0-9]{0,2}(,[0-9]{3})+(\.[0-9]+)?\z"


def salvage_rejected(
    spark: SparkSession,
    loaded: str,
    output: str | None = None,
    date_formats: Sequence[str] = (),
    missing_words: Sequence[str] = (),
    grouped_thousands: bool = False,
) -> DataFrame:
    """Reprocess the rejected lines in `loaded`, an output folder of `load_landed_files`, and return each line's outcome.

    Dates may also match `date_formats` such as dd/MM/yyyy, unless two formats give different dates. In date and number
    columns, `missing_words` such as n/a are treated as null (case-insensitive). With `grouped_thousands`, numbers may
    contain thousands separators, as in 1,234.50.

    `output` has the same layout as a load: the tables contain only the salvaged rows, and `rejected/` contains the
    lines that are still malformed, which can be reprocessed again. Each line is returned with its original error in
    `rejected_for`, and with a `reason` if it is still rejected.
    """
    folder = Star(spark, loaded).output_folder("salvaged", output)
    rejected_tables = Star(spark, f"{loaded}/rejected")
    tables = [table for table in STAR_TABLES if table in rejected_tables]
    if not tables:
        raise FileNotFoundError(f"{loaded} is not the output of a load")

    def normalize_cell(cell: Column, sql_type: str) -> Column:
        if sql_type == "string":
            return cell
        text = trim(cell)
        fallback = (
            _parse_date(text, date_formats)
            if sql_type == "date"
            else _strip_thousands_separators(text, grouped_thousands)
        )
        is_missing = lower(text).isin([word.lower() for word in missing_words])
        return coalesce(
            when(is_missing, "").when(isnull(cast_cell(cell, sql_type)), fallback), cell
        )

    def salvage_table(table: Table) -> DataFrame:
        lines = rejected_tables.as_stored(table.name).withColumnRenamed(
            "reason", "rejected_for"
        )
        records = parse_cells(lines, table, normalize_cell).select(
            *lines.columns, "reason", *table.columns
        )
        records = stored(records, "records")
        write_table(
            records.where(isnull("reason")).select(*table.columns), folder, table.name
        )
        malformed_df = records.where(isnotnull("reason")).select(
            "file_name", "line_text", "reason"
        )
        write_table(malformed_df, f"{folder}/rejected", table.name)
        return records.select(
            lit(table.name).alias("target_table"), *lines.columns, "reason"
        )

    return union_by_name(
        run_concurrently(spark, [partial(salvage_table, table) for table in tables])
    )


def _parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse `text` to an ISO date string, or null if no format matches or the matching formats disagree."""
    candidates = array(
        *[try_to_timestamp(text, lit(pattern)) for pattern in formats]
    ).cast("array<date>")
    distinct_dates = array_distinct(array_compact(candidates))
    return when(size(distinct_dates) == 1, get(distinct_dates, 0).cast("string"))


def _strip_thousands_separators(text: Column, grouped_thousands: bool) -> Column:
    return when(
        lit(grouped_thousands) & text.rlike(_GROUPED_NUMBER_PATTERN),
        replace(text, lit(",")),
    )
