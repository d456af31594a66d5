"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import inspect
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starledger import build_session
from starledger.model import Table


def start_session(checkpoint_dir: str) -> SparkSession:
    """Start a local session tuned for fast startup. `checkpoint_dir` is used only if none is already configured."""
    spark = build_session(
        8,
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample sources sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts (missing columns are null). Decimals and dates may be strings."""
    spark_schema = StructType.fromDDL(
        schema.schema if isinstance(schema, Table) else schema
    )
    arrow_schema = to_arrow_schema(spark_schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    typed_records = [
        {
            name: _cast_value(value, arrow_schema.field(name).type)
            for name, value in record.items()
        }
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_records, arrow_schema), spark_schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as scalars if exactly one is given."""
    rows = _sort_rows(df.select(*columns or ["*"]).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def keyed(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each unique key to a scalar (one column), a tuple (several) or the whole row (none)."""
    rows = df.collect()
    selected_values = [
        (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns) or row
        )
        for row in rows
    ]
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    return {row[key]: value for row, value in zip(rows, selected_values)}


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_alike, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(
    df: DataFrame, node_type: str, metric: str, description_filter: str = ""
) -> list[int]:
    """Run the query and return `metric` for each executed plan node of type `node_type`.

    Only nodes whose description contains `description_filter` are included. Reused nodes are counted once.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while stack:
        node = stack.pop()
        class_name = node.getClass().getSimpleName()
        if class_name == node_type and description_filter in node.simpleString(100):
            metric_values.append(node.metrics().apply(metric).value())
        if class_name == "AdaptiveSparkPlanExec" or class_name.endswith(
            "QueryStageExec"
        ):
            stack.append(
                node.executedPlan()
                if class_name == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        else:
            stack += [
                nodes.apply(i)
                for nodes in (node.children(), node.subqueries())
                for i in range(nodes.size())
            ]
    return metric_values


def count_scanned_rows(df: DataFrame, table: Table) -> list[int]:
    """Return the number of rows read by each file scan of the table, excluding skipped row groups and pages."""
    return collect_plan_metrics(df, "FileSourceScanExec", "numOutputRows", table.name)


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it across all actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_shuffled_rows(df: DataFrame) -> list[int]:
    return sorted(
        collect_plan_metrics(df, "ShuffleExchangeExec", "shuffleRecordsWritten")
    )


def read_json_lines(folder: Path | str) -> list:
    contents = [
        file.read_text(encoding="utf-8") for file in Path(folder).glob("part-*")
    ]
    return [json.loads(line) for content in contents for line in content.splitlines()]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the folder's Parquet tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '**/*.parquet' if path.is_dir() else path}'"
        )
    return connection


def get_reference_sql_path(query: Callable) -> Path:
    """Return the path of the reference SQL file that defines a query's expected result."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def assert_matches_sql(df: DataFrame, sql_path: Path, folder: str) -> None:
    expected = connect_duckdb(folder).sql(sql_path.read_text(encoding="utf-8"))
    assert df.columns == list(expected.columns), f"{df.columns} != {expected.columns}"
    assert_same_rows(df.collect(), expected.fetchall())


def _cast_value(value, arrow_type: pa.DataType):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(arrow_type):
        return datetime.date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.datetime.fromisoformat(value)
    return value


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(value):
        return (
            (1, 0)
            if value is None
            else (0, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _alike(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_alike, found, wanted))
    return (
        found.asDict() if isinstance(found, Row) and isinstance(wanted, dict) else found
    ) == wanted
