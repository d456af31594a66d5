"""Full refresh of the warehouse and registration of its reporting views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit

from starledger.concurrency import run_concurrently
from starledger.functions.numbers import or_zero
from starledger.functions.rules import first_failed_rule
from starledger.model import DIMENSIONS, FACTS, INVENTORY, STAR_TABLES, Table
from starledger.operators.joins import union_by_name
from starledger.operators.repeats import distinct_versions, sorted_versions
from starledger.quality.constraints import INVENTORY_BALANCE_DIFF, ROW_RULES
from starledger.reports.cash import cashflow_analysis
from starledger.reports.kpis import management_kpi_monthly
from starledger.reports.markets import fulfillment_efficiency
from starledger.reports.products import sales_mix
from starledger.reports.supply import inventory_health
from starledger.sources.clustering import ROWS_PER_GROUP, cluster_order, store_clustered
from starledger.sources.tables import validate_schema, store_table, write_table
from starledger.sources.workspace import checkpointed
from starledger.star import Source, Star

VIEWS = {
    "vw_management_kpi_monthly": management_kpi_monthly,
    "vw_sales_mix": sales_mix,
    "vw_inventory_health": inventory_health,
    "vw_fulfillment_efficiency": fulfillment_efficiency,
    "vw_cashflow_analysis": cashflow_analysis,
}

_CONSTRAINTS = {
    **ROW_RULES,
    INVENTORY: {"stock_balances": f"{INVENTORY_BALANCE_DIFF} = 0"},
}


def warehouse_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Overwrite the warehouse in `output` with valid source rows, register its views, and return row counts per table.

    All schemas are validated before anything is written, dimensions load before facts, and a failed step aborts
    the job. Exact duplicates load once. Rows that violate a constraint go to `rejected/` with its name as `reason`.
    Facts are partitioned by month and clustered, so filters on id, product, channel or region skip most of the data.
    """
    star = Star.open(spark, source)
    folder = star.output_folder("warehouse", output)
    run_concurrently(
        spark, [partial(_check_schema, star, table) for table in STAR_TABLES]
    )
    load_results = {}
    for tables in (DIMENSIONS, FACTS):
        load_tasks = [
            partial(_load_table, star[table], table, folder, rows_per_group)
            for table in tables
        ]
        load_results |= zip(tables, run_concurrently(spark, load_tasks))
    register_views(
        spark,
        Star(
            spark,
            **{table.name: loaded_df for table, (_, loaded_df) in load_results.items()},
        ),
    )
    return _reconcile_row_counts(spark, load_results)


def register_views(spark: SparkSession, star: Star) -> None:
    """Register the five reporting views as temporary views for `spark.sql`."""
    for name, build_report in VIEWS.items():
        build_report(spark, star).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a SQL statement against the eight star schema tables and the five reporting views."""
    star = Star.open(spark, source)
    for table in STAR_TABLES:
        star[table].createOrReplaceTempView(table.name)
    register_views(spark, star)
    return spark.sql(statement)


def validate_rows(
    rows: DataFrame, table: Table, sort_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as `copies` and the first violated constraint as `reason`.

    Conflicting rows that share a key are all rejected, as there is no way to tell which is correct. If
    `sort_columns` is given, the result is range-partitioned by them.
    """
    rules = {
        **{f"{name}_required": f"{name} IS NOT NULL" for name in table.columns},
        "key_unique": "NOT is_contested",
        **_CONSTRAINTS.get(table, {}),
    }
    deduped_df = (
        sorted_versions(rows, table.key, sort_columns)
        if sort_columns
        else distinct_versions(rows, table.key)
    )
    return deduped_df.select(
        *table.columns, "copies", first_failed_rule(rules).alias("reason")
    )


def _check_schema(star: Star, table: Table) -> None:
    try:
        validate_schema(star.as_stored(table.name), table)
    except AnalysisException as error:
        # An empty table partitioned by month has no data files, so there is no schema to validate.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise


def _load_table(
    rows: DataFrame, table: Table, folder: str, rows_per_group: int
) -> tuple[DataFrame, DataFrame]:
    """Validate and write a table. Facts are validated in clustering order, so both steps share one shuffle."""
    sort_columns = ()
    if table in FACTS:
        rows = checkpointed(rows)
        sort_columns = cluster_order(rows, table)
    checked_df = checkpointed(validate_rows(rows, table, sort_columns))
    write_table(checked_df.where(isnotnull("reason")), f"{folder}/rejected", table.name)
    valid_df = checked_df.where(isnull("reason")).select(*table.columns)
    if table in FACTS:
        return checked_df, store_clustered(
            valid_df, folder, table, rows_per_group, ranged_by=sort_columns
        )
    return checked_df, store_table(valid_df, folder, table.name)


def _reconcile_row_counts(
    spark: SparkSession, load_results: Mapping[Table, tuple[DataFrame, DataFrame]]
) -> DataFrame:
    """Count read, duplicate, rejected and loaded rows per table. Seeding with table names keeps empty tables listed."""
    audit_dfs = [
        spark.range(1).select(
            explode(lit([table.name for table in load_results])).alias("table_name")
        )
    ]
    for table, (checked_df, loaded_df) in load_results.items():
        name_col = lit(table.name).alias("table_name")
        audit_dfs += [
            checked_df.select(name_col, "copies", "reason"),
            loaded_df.select(name_col, lit(True).alias("is_loaded")),
        ]
    return (
        union_by_name(audit_dfs)
        .groupBy("table_name")
        .agg(
            or_zero(F.sum("copies")).alias("rows_read"),
            or_zero(F.sum(col("copies") - 1)).alias("rows_repeated"),
            count("reason").alias("rows_rejected"),
            count("is_loaded").alias("rows_loaded"),
        )
    )
