"""Publish the star schema and its reporting views to the catalog so that they persist across Spark sessions."""

from __future__ import annotations

import datetime
import json
import uuid
from contextlib import ExitStack
from functools import partial
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from starledger.concurrency import run_concurrently
from starledger.functions.numbers import money
from starledger.model import CALENDAR, STAR_TABLES, Table
from starledger.operators.joins import join_totals_to_spine, union_by_name
from starledger.quality.changes import compare_stars
from starledger.quality.outcome import report_failures
from starledger.sources import filesystem
from starledger.sources.clustering import clustered_writer
from starledger.sources.workspace import output_folder
from starledger.star import Source, Star

# Maps each view to the column summed to verify that it is readable. Catalogs store views as SQL: see `views/`.
VIEW_TOTAL_COLUMNS = {
    "vw_management_kpi_monthly": "net_sales",
    "vw_sales_mix": "net_sales",
    "vw_inventory_health": "inventory_value",
    "vw_fulfillment_efficiency": "shipped_qty",
    "vw_cashflow_analysis": "signed_amount",
}

# Suffix of the marker file for a fully written release table. Clusters may disable Hadoop's own _SUCCESS marker.
_WRITTEN_MARKER_SUFFIX = ".written"
_RELEASES_SCHEMA = pa.schema(
    {"release": pa.string(), "tables_written": pa.int32(), "tables_live": pa.int32()}
)


def publish_catalog(
    spark: SparkSession,
    source: Source,
    database: str = "starledger",
    location: str | None = None,
) -> DataFrame:
    """Publish the eight tables and five views to a catalog database, and return each view's totals per quarter.

    The totals are read through a new session. Each run writes the tables to a new release directory under `location`,
    then repoints each table with a single catalog operation. Tables are never missing, so all views stay readable if
    a run is interrupted. Old files are retained, and a session that has read them keeps using them until it refreshes
    the table. Use `catalog_releases` to detect a partial publish and `switch_catalog` to complete or roll it back.
    """
    star = Star.open(spark, source)
    location = filesystem.qualified_path(
        spark, output_folder(spark, "catalog", location)
    )
    release = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )

    def write_release_table(table: Table) -> None:
        writer = (
            clustered_writer(star[table], table) if table.month else star[table].write
        )
        writer.parquet(f"{location}/{release}/{table.name}")
        filesystem.publish_text(
            spark, f"{location}/{release}", f"{table.name}{_WRITTEN_MARKER_SUFFIX}", ""
        )

    run_concurrently(
        spark, [partial(write_release_table, table) for table in STAR_TABLES]
    )
    return switch_catalog(spark, location, release, database)


def switch_catalog(
    spark: SparkSession, location: str, release: str, database: str = "starledger"
) -> DataFrame:
    """Point a database's tables and views at an existing release, and return the views' totals.

    No data is moved. Use this to complete an interrupted publish, roll back to an earlier release, or restore a lost
    catalog. An incomplete release is rejected before any changes are made.
    """
    quoted_database = _quote_identifier(database)
    location = filesystem.qualified_path(spark, location)
    _require_complete_release(spark, location, release)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_database} LOCATION {{path}}",
        path=location,
    )
    _set_table_locations(spark, quoted_database, f"{location}/{release}")
    for view in VIEW_TOTAL_COLUMNS:
        definition = (resources.files(__package__) / "views" / f"{view}.sql").read_text(
            encoding="utf-8"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_database}.{view} AS\n{definition.format(database=quoted_database)}"
        )
    return spark.createDataFrame(
        _compute_view_totals(spark.newSession(), quoted_database).toArrow()
    )


def catalog_releases(
    spark: SparkSession,
    location: str,
    database: str = "starledger",
    strict: bool = False,
) -> DataFrame:
    """List the releases in a location, oldest first, with their counts of written and live tables.

    Reports a failure unless all eight tables point at the same release, since the views would otherwise mix old and
    new data.
    """
    location = filesystem.qualified_path(spark, location)
    table_paths = [
        _get_location_if_compatible(
            spark, f"{_quote_identifier(database)}.{table.name}", table
        )
        for table in STAR_TABLES
    ]
    live_release_paths = [
        filesystem.qualified_path(spark, path).rpartition("/")[0]
        for path in table_paths
        if path
    ]
    releases = [
        {
            "release": name,
            "tables_written": written_count,
            "tables_live": live_release_paths.count(f"{location}/{name}"),
        }
        for name in filesystem.list_names(spark, location)
        if (
            written_count := len(STAR_TABLES)
            - len(_find_missing_tables(spark, f"{location}/{name}"))
        )
    ]
    is_consistent = any(
        release["tables_live"] == len(STAR_TABLES) for release in releases
    )
    failures = (
        []
        if is_consistent
        else [f"the tables of {database} are not all of one release"]
    )
    return report_failures(
        spark.createDataFrame(pa.Table.from_pylist(releases, _RELEASES_SCHEMA)),
        failures,
        strict,
    )


def open_release(spark: SparkSession, location: str, release: str) -> Star:
    """Load the star schema from a release, live or not. Pass it as any job's source to reproduce a past report."""
    _require_complete_release(spark, location, release)
    readers = {table.name: spark.read.schema(table.schema) for table in STAR_TABLES}
    return Star(
        spark,
        **{
            name: reader.parquet(f"{location}/{release}/{name}")
            for name, reader in readers.items()
        },
    )


def compare_releases(
    spark: SparkSession,
    location: str,
    earlier: str,
    later: str,
    closed_through: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report what was added, removed and changed between two releases, per table and month.

    Any difference in a month up to and including `closed_through` is reported as a failure.
    """
    before, after = (
        open_release(spark, location, release) for release in (earlier, later)
    )
    return compare_stars(spark, before, after, closed_through, strict)


def _require_complete_release(spark: SparkSession, location: str, release: str) -> None:
    if missing := _find_missing_tables(spark, f"{location}/{release}"):
        raise FileNotFoundError(
            f"The release {release} in {location} lacks {', '.join(missing)}"
        )


def _quote_identifier(database: str) -> str:
    return f"`{database.replace('`', '``')}`"


def _find_missing_tables(spark: SparkSession, folder: str) -> list[str]:
    return [
        table.name
        for table in STAR_TABLES
        if not filesystem.exists(
            spark, f"{folder}/{table.name}{_WRITTEN_MARKER_SUFFIX}"
        )
    ]


def _set_table_locations(spark: SparkSession, database: str, folder: str) -> None:
    """Point each table at `folder`, dimensions first. On failure, roll back the locations already changed."""
    with ExitStack() as rollback_stack:
        for table in STAR_TABLES:
            name, path = f"{database}.{table.name}", f"{folder}/{table.name}"
            set_location = partial(
                spark.sql, f"ALTER TABLE {name} SET LOCATION {{path}}"
            )
            if previous_path := _get_location_if_compatible(spark, name, table):
                set_location(path=path)
                rollback_stack.callback(set_location, path=previous_path)
                continue
            if spark.catalog.tableExists(name):
                # The table was created elsewhere or has an older schema. Rename it, as DROP could delete its files.
                spark.sql(
                    f"ALTER TABLE {name} RENAME TO {name}_replaced_{uuid.uuid4().hex[:8]}"
                )
            spark.sql(
                f"CREATE TABLE {name} ({table.schema}) USING parquet LOCATION {{path}}",
                path=path,
            )
        rollback_stack.pop_all()


def _get_location_if_compatible(
    spark: SparkSession, name: str, table: Table
) -> str | None:
    """Return the location of an external, unpartitioned Parquet table with the expected schema, otherwise None."""
    if not spark.catalog.tableExists(name):
        return None
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    has_expected_format = (
        metadata["type"],
        metadata.get("provider"),
        metadata.get("partition_columns"),
    ) == ("EXTERNAL", "parquet", None)
    columns = [
        (row.col_name, row.data_type) for row in spark.sql(f"DESCRIBE {name}").collect()
    ]
    return (
        metadata["location"]
        if has_expected_format and columns == list(table.columns.items())
        else None
    )


def _compute_view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and total amount for each view and each quarter in the calendar."""
    totals = union_by_name(
        spark.table(f"{database}.{view}")
        .groupBy(lit(view).alias("view_name"), "quarter_seq")
        .agg(count("*").alias("view_rows"), money(F.sum(column)).alias("total_amount"))
        for view, column in VIEW_TOTAL_COLUMNS.items()
    )
    quarters = (
        spark.table(f"{database}.{CALENDAR.name}").select("quarter_seq").distinct()
    )
    spine = quarters.select(
        explode(lit(list(VIEW_TOTAL_COLUMNS))).alias("view_name"), "quarter_seq"
    )
    return join_totals_to_spine(spine, ["view_name", "quarter_seq"], totals)
