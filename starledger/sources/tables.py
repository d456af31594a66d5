"""I/O for Parquet tables and small JSON documents. Each table is stored as `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from starledger.functions.labels import map_code
from starledger.model import Table


class SchemaMismatchError(ValueError):
    """Raised when a table's columns differ from its declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    rows = spark.read.schema(table.schema).parquet(table_path(folder, table.name))
    return rows if rows.columns == list(table.columns) else rows.select(*table.columns)


def validate_schema(rows: DataFrame, table: Table) -> None:
    """Raise `SchemaMismatchError` listing any columns that are missing, undeclared or of the wrong type."""
    actual_types = dict(rows.dtypes)
    if actual_types.get(table.month) == "int":
        # Partition folder names carry no type, so Spark infers the month column as int instead of bigint.
        actual_types[table.month] = "bigint"
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, declared {table.columns.get(name, 'nowhere')}"
        for name in {**table.columns, **actual_types}
        if actual_types.get(name) != table.columns.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def write_table(
    rows: DataFrame, folder: str, name: str, month: str | None = None
) -> None:
    """Overwrite an entire table, partitioned by the `month` column if given.

    The rebalance hint coalesces a small month into one file and splits a large one across many tasks.
    """
    writer = (
        rows.hint("rebalance", month).write.partitionBy(month) if month else rows.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        table_path(folder, name)
    )


def store_table(
    rows: DataFrame, folder: str, name: str, month: str | None = None
) -> DataFrame:
    """Write a table and read it back, so that downstream steps scan the files instead of recomputing it."""
    write_table(rows, folder, name, month)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(
        table_path(folder, name)
    )
    return written_df.select(*rows.columns) if month else written_df


def store_declared(
    rows: DataFrame, folder: str, table: Table, *extra: str
) -> DataFrame:
    """Store rows with a model table's declared schema and month partitioning, appending the `extra` columns."""
    cast_exprs = [
        f"CAST({name} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]
    return store_table(
        rows.selectExpr(*cast_exprs, *extra), folder, table.name, table.month
    )


def write_with_overflow_check(
    rows: DataFrame, folder: str, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Store rows with wider decimal types as a model table. Return the written table and the amounts that overflowed.

    An `Observation` counts overflows during the write, so listing them recomputes the rows only if there are any.
    """
    observation = Observation()
    overflow_cols = _overflow_amounts(rows, table).values()
    narrowed_df, _ = split_overflows(
        rows.observe(observation, count(coalesce(*overflow_cols)).alias("oversized")),
        table,
    )
    written_df = store_declared(narrowed_df, folder, table)
    # Check for empty output first: Spark prunes a step that yields no rows from the plan, along with its metrics.
    no_overflow = written_df.isEmpty() or not observation.get["oversized"]
    return written_df, split_overflows(rows.limit(0) if no_overflow else rows, table)[1]


def split_overflows(rows: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Cast decimal columns to their declared types. Return the cast rows and each overflowing amount with its row key.

    Overflowing amounts become null, so a caller that stores the rows must also store and report the overflows.
    """
    overflow_exprs = _overflow_amounts(rows, table)
    narrowed_cols = {
        name: col(name).try_cast(table.columns[name]) for name in overflow_exprs
    }
    overflow_cols = [expr.alias(name) for name, expr in overflow_exprs.items()]
    amounts_df = rows.select(
        lit(table.name).alias("table_name"),
        to_json(struct(*table.key)).alias("key"),
        *overflow_cols,
    )
    overflow_df = amounts_df.unpivot(
        ["table_name", "key"], list(overflow_exprs), "column_name", "value"
    ).where(isnotnull("value"))
    reason = map_code(
        "column_name",
        {name: f"too large for {table.columns[name]}" for name in overflow_exprs},
    )
    return rows.withColumns(narrowed_cols), overflow_df.withColumn("reason", reason)


def _overflow_amounts(rows: DataFrame, table: Table) -> dict[str, Column]:
    """Map each decimal column not of its declared type to an expression: the amount if it overflows, else null."""
    wide_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith("decimal") and dtype != table.columns[name]
    ]
    return {
        name: when(isnull(col(name).try_cast(table.columns[name])), col(name))
        for name in wide_cols
    }


def write_json_document(document: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one UTF-8 JSON object, including null fields."""
    document.coalesce(1).write.json(path, mode="overwrite", ignoreNullFields=False)
