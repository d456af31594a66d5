"""Load CSV files from a landing folder, using a declared or an inferred schema.

Multiline records are not supported, so files of any size can be split across tasks and read line by line.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from starledger.concurrency import run_concurrently
from starledger.functions.cells import (
    infer_cell_type,
    cast_cell,
    split_cells,
    unquoted,
    strip_carriage_return,
)
from starledger.model import LANDING, STAR_TABLES, Table
from starledger.operators.joins import join_totals_to_spine, lookup_join, union_by_name
from starledger.operators.ordering import exclusive_running_sum
from starledger.quality.outcome import report_failures
from starledger.session import ship_with_tasks
from starledger.sources import filesystem
from starledger.sources.landing import (
    CSV_EXTENSIONS,
    LOADED,
    NO_HEADER,
    NO_RECORD,
    OTHER_ORDER,
    REJECTED,
    LandingSnapshot,
    describe_file_errors,
    aggregate_file_stats,
    top_level_name,
)
from starledger.sources.tables import store_table, write_table
from starledger.sources.workspace import output_folder, stored
from starledger.star import Source, Star

# Name of the audit table that records every file found by a load.
FILES = "files"

_MARKED_LINES_SCHEMA = (
    "file_name string, read_bytes long, line_text string, is_header boolean"
)
_INFERRED_TYPES = ("empty", "number", "date", "text")
_MAX_DECIMAL_DIGITS = 38


def load_landed_files(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    strict: bool = False,
    skip_resent: bool = False,
    max_rejected_share: Decimal | None = None,
) -> Star:
    """Load every star schema table that has a `<name>/` folder of CSV files or a `<name>.csv` file in `landing`.

    Each record is written either to its typed table in `output`, or to `rejected/` with its file, text and reason.
    The `files` audit table lists every file, regardless of name, with its status and line counts. A failure is
    reported for any CSV file that was not read, has no header, has the table's columns in a different order, or has
    more than `max_rejected_share` of its records rejected.

    With `skip_resent`, each table's files are deduplicated by their data lines and only the first by name is loaded.
    Duplicates get the status `resent` and reference the loaded file in `copy_of`.
    """
    folder = output_folder(spark, "landed-tables", output)
    snapshot = LandingSnapshot(spark, landing)
    paths_by_table = group_paths_by_table(snapshot)

    def load_table(table: Table) -> tuple[DataFrame, DataFrame]:
        records = parse_records(
            union_by_name(map(snapshot.lines, paths_by_table[table])), table
        )
        records, file_stats = (
            _drop_duplicate_files(records)
            if skip_resent
            else _materialize_with_file_stats(records)
        )
        valid_df = select_valid_rows(records, table)
        rejected_df = rejected_lines(records)
        relative_path = regexp_replace("file_name", f"^{table.name}/", "")
        write_table(
            rejected_df.withColumn("file_name", relative_path),
            f"{folder}/rejected",
            table.name,
        )
        return store_table(valid_df, folder, table.name), file_stats

    loaded_dfs, file_stats = zip(
        *run_concurrently(
            spark, [partial(load_table, table) for table in paths_by_table]
        )
    )
    audit_df = snapshot.account(union_by_name(file_stats))
    audit_df = store_table(
        _flag_duplicate_files(audit_df) if skip_resent else audit_df, folder, FILES
    )
    star = Star(
        spark,
        **{table.name: df for table, df in zip(paths_by_table, loaded_dfs)},
        **{FILES: audit_df},
    )
    report_failures(
        audit_df,
        [
            *describe_file_errors(audit_df),
            *_check_reject_rate(audit_df, max_rejected_share),
        ],
        strict,
    )
    return star


def _materialize_with_file_stats(
    records: DataFrame, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize the records so that files are parsed only once, and return them with per-file statistics."""
    records = stored(clear_valid_raw_text(records), "records")
    return records, count_records_by_file(records, *extra_aggs)


def _drop_duplicate_files(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the records from non-duplicate files, along with the statistics for all files."""
    records, file_stats = _materialize_with_file_stats(
        records.withColumn("hash", record_hash()), F.sum("hash").alias("checksum")
    )
    file_stats = with_copy_of(file_stats)
    originals = file_stats.where(isnull("copy_of")).select("file_name", "read_bytes")
    return lookup_join(records, originals, originals.columns), file_stats


def _flag_duplicate_files(audit_df: DataFrame) -> DataFrame:
    is_duplicate = isnotnull("copy_of")
    status = when(is_duplicate & (col("status") == "read"), "resent").otherwise(
        col("status")
    )
    line_counts = {
        name: when(is_duplicate, 0).otherwise(col(name))
        for name in ("loaded_lines", "rejected_lines")
    }
    return audit_df.withColumns({"status": status, **line_counts})


def _check_reject_rate(audit_df: DataFrame, threshold: Decimal | None) -> list[str]:
    if threshold is None:
        return []
    failed_files = audit_df.where(
        col("rejected_lines") > expr("loaded_lines + rejected_lines") * threshold
    )
    file_count, example = failed_files.agg(count("*"), F.min("file_name")).first()
    return (
        [
            f"{file_count} file(s) with over {threshold:.1%} of their records rejected, such as {example}"
        ]
        if file_count
        else []
    )


def group_paths_by_table(snapshot: LandingSnapshot) -> dict[Table, list[str]]:
    """Map each table to the top-level landing files and folders named after it, and mark all others as skipped."""
    names = filesystem.list_names(snapshot.spark, snapshot.folder)
    paths_by_table = {
        table: paths
        for table in STAR_TABLES
        if (
            paths := [
                table.name + suffix
                for suffix in ("", *CSV_EXTENSIONS)
                if table.name + suffix in names
            ]
        )
    }
    if not paths_by_table:
        raise FileNotFoundError(
            f"{snapshot.folder} has no files for any table of the star"
        )
    snapshot.skip(
        ~top_level_name().isin(
            [name for paths in paths_by_table.values() for name in paths]
        ),
        "named for no table",
    )
    return paths_by_table


def parse_records(lines: DataFrame, table: Table) -> DataFrame:
    """Parse landing lines into the table's columns by position, in batch or streaming mode.

    Malformed lines get a `reason`. `is_record` is false for the first line of each file and for empty lines.
    `header_flaw` is set if a first line parses as a valid record or lists the table's columns in a different order.
    """
    parsed = parse_cells(
        lines.mapInArrow(ship_with_tasks(_mark_headers), _MARKED_LINES_SCHEMA), table
    )
    is_record = (
        ~col("is_header") & (strip_carriage_return(col("line_text")) != "")
    ).alias("is_record")
    expected_names = list(table.columns)
    actual_names = array(*[lower(trim(f"{name}_cell")) for name in table.columns])
    is_reordered = (actual_names != lit(expected_names)) & (
        sort_array(actual_names) == lit(sorted(expected_names))
    )
    header_error = when(
        col("is_header"),
        when(isnull("reason"), NO_HEADER).when(is_reordered, OTHER_ORDER),
    )
    validated = parsed.withColumn("header_flaw", header_error)
    return validated.select(
        "file_name",
        "read_bytes",
        "line_text",
        is_record,
        *table.columns,
        "reason",
        "header_flaw",
    )


def parse_cells(
    lines: DataFrame,
    table: Table,
    normalize_cell: Callable[[Column, str], Column] | None = None,
) -> DataFrame:
    """Parse `line_text` into the table's typed columns, their text as `<name>_cell`, and a `reason` if malformed.

    If given, `normalize_cell` is applied to each cell before casting, and also receives the column's SQL type.
    """
    split_df = lines.withColumn(
        "cells", split_cells(strip_carriage_return(col("line_text")))
    )
    split_df = split_df.withColumns(
        {
            f"{name}_cell": unquoted(get("cells", i))
            for i, name in enumerate(table.columns)
        }
    )
    cell_types = {f"{name}_cell": sql_type for name, sql_type in table.columns.items()}
    if normalize_cell:
        split_df = split_df.withColumns(
            {
                cell: normalize_cell(col(cell), sql_type)
                for cell, sql_type in cell_types.items()
            }
        )
    typed_cols = [
        cast_cell(col(f"{name}_cell"), sql_type).alias(name)
        for name, sql_type in table.columns.items()
    ]
    reason = coalesce(
        when(
            size("cells") != len(table.columns),
            format_string("%d fields", size("cells")),
        ),
        *[
            when(
                isnull(name) & (trim(f"{name}_cell") != ""), f"{name} is no {sql_type}"
            )
            for name, sql_type in table.columns.items()
        ],
    )
    # The explode acts as a barrier to predicate pushdown. Without it, Spark would inline `reason` into downstream
    # filters and split the line once per field.
    return split_df.select("*", *typed_cols).withColumn(
        "reason", explode(array(reason))
    )


def _mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each file's first block as a header. Relies on tasks reading their blocks sequentially.

    Spark's CSV reader can skip headers too, but it also drops whitespace-only lines and always applies quote handling.
    """
    previous_file = None
    for batch in filter(len, batches):
        first_block_files = pc.if_else(
            pc.equal(batch["block"], 0), batch["file_name"], None
        )
        lagged_files = pa.concat_arrays(
            [pa.array([previous_file], first_block_files.type), first_block_files[:-1]]
        )
        is_header = pc.and_(
            first_block_files.is_valid(),
            pc.not_equal(first_block_files, lagged_files).fill_null(True),
        )
        yield batch.drop_columns("block").append_column("is_header", is_header)
        previous_file = first_block_files[-1].as_py()


def select_valid_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return the typed columns of the valid records."""
    return records.where("is_record AND reason IS NULL").select(*table.columns)


def rejected_lines(records: DataFrame) -> DataFrame:
    """Return the file name, raw text and rejection reason of each malformed record."""
    return records.where("is_record AND reason IS NOT NULL").select(
        "file_name", "line_text", "reason"
    )


def clear_valid_raw_text(records: DataFrame) -> DataFrame:
    """Set `line_text` to null for valid records, since only rejected ones need their raw text."""
    return records.withColumn("line_text", when(isnotnull("reason"), col("line_text")))


def count_records_by_file(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the output of `parse_records` by file and outcome, for the audit table."""
    outcome = (
        when(~col("is_record"), NO_RECORD)
        .when(isnull("reason"), LOADED)
        .otherwise(REJECTED)
    )
    return aggregate_file_stats(records.withColumn("fate", outcome), *extra_aggs)


def record_hash() -> Column:
    """Hash the raw text of a record from `parse_records`. Summing per file gives an order-independent `checksum`."""
    return when(
        col("is_record"), xxhash64(strip_carriage_return(col("line_text")))
    ).cast("decimal(28,0)")


def with_copy_of(file_stats: DataFrame, *group_cols: str) -> DataFrame:
    """Replace `checksum` with `copy_of`: the first file by name with the same data lines, or null for that file."""
    dedup_keys = [*group_cols, "loaded_lines", "rejected_lines", "checksum"]
    file_stats = stored(file_stats, "tallies")
    originals = file_stats.groupBy(*dedup_keys).agg(
        F.min("file_name").alias("original")
    )
    copy_of = nullif("original", "file_name").alias("copy_of")
    return lookup_join(file_stats, originals, dedup_keys, "left").select(
        *file_stats.drop("checksum").columns, copy_of
    )


def csv_load_inferred(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each landed file's column types (number, date or text), with the supporting cell counts."""
    return infer_columns(Star.open(spark, source)[LANDING]).drop(
        "whole_digits", "places"
    )


def import_csv_folder(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return one row per cell of a folder's CSV files, typed as a number, date or text.

    No schema is required, and headers may differ between files. Types are inferred per cell, and text is not trimmed.
    A line whose field count differs from its header's goes to `rejected_lines` with its file name and raw text.
    The `files` audit table lists every file, regardless of name, with its status and line counts. A failure is
    reported for any CSV file that was not read.
    """
    output, snapshot = output_folder(spark, "csv-import", output), LandingSnapshot(
        spark, folder
    )
    snapshot.require_outside(output)
    line = strip_carriage_return(col("line_text"))
    outcome = when((col("line_no") == 1) | (line == ""), NO_RECORD).when(
        size("cells") == size("names"), LOADED
    )
    records = _with_line_numbers(snapshot.lines()).select(
        "*", explode(array(split_cells(line))).alias("cells")
    )
    records = records.withColumn("fate", outcome.otherwise(REJECTED))
    is_valid = col("fate") == LOADED

    cells = records.where(is_valid).select(
        "file_name", "line_no", "names", posexplode("cells").alias("index", "cell")
    )
    cell, cell_type = col("cell"), col("kind")
    typed_cells = cells.withColumn("cell", unquoted(cell)).withColumn(
        "kind", infer_cell_type(cell)
    )
    values_df = typed_cells.select(
        "file_name",
        "line_no",
        (col("index") + 1).alias("column_position"),
        get("names", "index").alias("column_name"),
        when(cell_type == "number", trim(cell).cast("double")).alias("number_value"),
        when(cell_type == "date", trim(cell).cast("date")).alias("date_value"),
        when(~cell_type.isin("number", "date") & (cell != ""), cell).alias(
            "text_value"
        ),
    )
    rejected_df = records.where(col("fate") == REJECTED).select(
        "file_name", "line_no", "line_text"
    )
    tables = {
        "cells": values_df,
        FILES: snapshot.account(aggregate_file_stats(records)),
        "rejected_lines": rejected_df,
    }
    values_df, audit_df, _ = run_concurrently(
        spark, [partial(store_table, tables[name], output, name) for name in tables]
    )
    return report_failures(values_df, describe_file_errors(audit_df), strict)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under `path`, including headers, as input for `infer_columns` and `read_with_inferred_schema`."""
    return _with_line_numbers(LandingSnapshot(spark, path).lines()).drop(
        "read_bytes", "names"
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's `line_no` and the column `names` from its file's header.

    To avoid sorting the lines, they are numbered in read order and offset by the line count of the preceding blocks.
    """
    lines = stored(lines.withColumn("read_as", monotonically_increasing_id()), "lines")
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"),
        F.min("read_as").alias("first"),
        min_by("line_text", "read_as").alias("opening"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    header = nullif(strip_carriage_return(col("header")), lit(""))
    block_offsets = blocks.withColumn(
        "header", first("opening").over(file_window)
    ).select(
        "file_name",
        "block",
        (exclusive_running_sum("lines", file_window) + 1 - col("first")).alias("shift"),
        transform(split_cells(header), unquoted).alias("names"),
    )
    numbered = lookup_join(lines, block_offsets, ["file_name", "block"])
    return numbered.selectExpr(
        "file_name", "read_bytes", "read_as + shift AS line_no", "line_text", "names"
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer column types, returning one row per file and header field.

    A column is a number or a date only if all its non-empty cells are. Lines whose field count differs from the
    header's are ignored. Cells are pre-aggregated by field count, so headers join to the aggregates, not to every line.
    """
    split_df = _split_lines(lines).withColumn("width", size("cells"))
    column_keys = ["file_name", "width", "index"]
    headers, cells = (
        split_df.where(condition).select(
            "file_name", "width", posexplode("cells").alias("index", "cell")
        )
        for condition in (col("line_no") == 1, col("line_no") > 1)
    )
    trimmed_cell = trim("cell")
    integer_digits = length(substring_index(trimmed_cell, ".", 1))
    type_counts = (
        cells.withColumn("cell", unquoted(col("cell")))
        .groupBy(*column_keys, infer_cell_type(col("cell")).alias("kind"))
        .agg(
            count("*").alias("cells"),
            F.max(integer_digits).alias("whole_digits"),
            F.max(length(trimmed_cell) - integer_digits - 1).alias("places"),
        )
        .groupBy(*column_keys)
        .agg(
            *[
                F.sum(when(col("kind") == cell_type, col("cells"))).alias(
                    f"{cell_type}_cells"
                )
                for cell_type in _INFERRED_TYPES
            ],
            F.max("whole_digits").alias("whole_digits"),
            greatest(F.max("places"), lit(0)).alias("places"),
        )
    )
    number_count, date_count, text_count = (
        col(f"{cell_type}_cells") for cell_type in ("number", "date", "text")
    )
    inferred_type = when(
        (number_count > 0) & (date_count + text_count == 0), "number"
    ).when((date_count > 0) & (number_count + text_count == 0), "date")
    return join_totals_to_spine(headers, column_keys, type_counts).select(
        "file_name",
        (col("index") + 1).alias("column_position"),
        unquoted(col("cell")).alias("column_name"),
        inferred_type.otherwise("text").alias("inferred_type"),
        *[f"{cell_type}_cells" for cell_type in _INFERRED_TYPES],
        "whole_digits",
        "places",
    )


def read_with_inferred_schema(lines: DataFrame, file_name: str) -> DataFrame:
    """Return one file's rows cast to the inferred types. Numbers keep up to 38 digits, and text is not trimmed."""
    lines = lines.where(col("file_name") == file_name)
    columns = infer_columns(lines).orderBy("column_position").collect()
    records = _split_lines(lines).where(
        (col("line_no") > 1) & (size("cells") == len(columns))
    )
    typed_cols = [
        cast_cell(unquoted(get("cells", i)), _sql_type(column))
        for i, column in enumerate(columns)
    ]
    return records.select(*typed_cols).toDF(
        *[column["column_name"] for column in columns]
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    cells = split_cells(strip_carriage_return(col("line_text")))
    return lines.select("file_name", "line_no", explode(array(cells)).alias("cells"))


def _sql_type(column: Mapping) -> str:
    if column["inferred_type"] != "number":
        return "date" if column["inferred_type"] == "date" else "string"
    precision = column["whole_digits"] + column["places"]
    return (
        f"decimal({precision},{column['places']})"
        if precision <= _MAX_DECIMAL_DIGITS
        else "double"
    )
