"""Pre-load audit of the files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from starledger.model import Table
from starledger.operators.joins import union_by_name
from starledger.quality.outcome import report_failures
from starledger.sources.csv_load import (
    group_paths_by_table,
    record_hash,
    count_records_by_file,
    parse_records,
    with_copy_of,
)
from starledger.sources.landing import LandingSnapshot, describe_file_errors
from starledger.sources.workspace import stored


def audit_landing(spark: SparkSession, landing: str, strict: bool = False) -> DataFrame:
    """Report how `load_landed_files` would handle each file in a landing folder, and detect duplicate files.

    This is a dry run: nothing is loaded. Each file is listed with its status, line counts by outcome and
    `target_table`. `copy_of` is the first file, by name, with the same data lines for that table. Files are compared by
    line counts and the sum of their 64-bit line hashes, so line order, line endings and compression are ignored. A file
    without data lines is never a duplicate.

    A duplicate file would load its rows twice, so it is a failure, as is a CSV file that cannot be read completely and
    correctly.
    """
    snapshot = LandingSnapshot(spark, landing)
    checksum = F.sum(record_hash()).alias("checksum")

    def count_table_records(table: Table, paths: list[str]) -> DataFrame:
        records = parse_records(union_by_name(map(snapshot.lines, paths)), table)
        return count_records_by_file(records, checksum).withColumn(
            "target_table", lit(table.name)
        )

    file_counts = union_by_name(
        count_table_records(*group) for group in group_paths_by_table(snapshot).items()
    )
    report = stored(
        snapshot.account(with_copy_of(file_counts, "target_table")), "audit"
    )
    num_duplicates, example = (
        report.where(isnotnull("copy_of")).agg(count("*"), F.min("file_name")).first()
    )
    duplicate_errors = (
        [f"{num_duplicates} file(s) sent again under another name, such as {example}"]
        if num_duplicates
        else []
    )
    return report_failures(
        report, [*describe_file_errors(report), *duplicate_errors], strict
    )
