"""Build the full star schema from its inputs, and export a star schema to CSV."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import array, col, date_add, expr, when

from starledger.concurrency import run_concurrently
from starledger.facts.inventory import inventory_rows
from starledger.facts.ledger import cash_controls, ledger_rows, quarterly_sales_pattern
from starledger.facts.production import production_rows
from starledger.facts.sales import (
    REJECTED_ORDERS_TABLE,
    derive_sales_rows,
    screen_orders,
)
from starledger.functions.numbers import money
from starledger.functions.periods import MONTHS_PER_QUARTER
from starledger.model import (
    CALENDAR,
    CONTROLS,
    DIMENSIONS,
    INVENTORY,
    LEDGER,
    ORDERS,
    PRODUCTION,
    PRODUCTS,
    STAR_TABLES,
    SUPPLY_PLAN,
    UNMAPPED,
    Table,
)
from starledger.operators.joins import join_totals_to_spine, union_by_name
from starledger.operators.profiling import aggregate_to_rows
from starledger.operators.stock import allocate_in_order
from starledger.plans.supply import clean_plan, warehouse_space
from starledger.quality.acceptance import (
    CALENDAR_MONTHS,
    StarSummary,
    summarise_star,
    write_quality_report,
)
from starledger.quality.outcome import report_failures, failed_checks
from starledger.reports.kpis import (
    CASH_TOTALS,
    PRODUCTION_TOTALS,
    MONTHLY_MART,
    QUARTERLY_MART,
    SALES_TOTALS,
    build_monthly_mart,
    build_quarterly_mart,
)
from starledger.reports.totals import closing_cash, monthly_totals, sum_by_quarter
from starledger.sources.csv_export import export_tables, export_path, read_csv
from starledger.sources.tables import (
    store_declared,
    write_with_overflow_check,
    store_table,
    write_table,
)
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

OVERSIZED_AMOUNTS_TABLE = "oversized_amounts"


def dataset_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months: int = CALENDAR_MONTHS,
    strict: bool = False,
) -> DataFrame:
    """Build the star schema from order entry, the supply plan and the cash controls, and return a quarterly summary.

    `output` can be used as the source for any report or check, and also contains both KPI marts and the rejected
    orders. `export/` contains the star schema and marts as CSV with their hashes, and `quality/` contains the data
    quality report and findings. Each run overwrites all outputs. With `strict`, failed checks raise
    `ChecksFailed` after everything has been written.

    A derived amount that overflows its column type is written to `oversized_amounts` with its row's key, and fails
    the `amounts_fit_columns` check.
    """
    inputs = Star.open(spark, source)
    folder = inputs.output_folder("dataset", output)
    star = write_star(inputs, folder)
    star_summary = summarise_star(star)

    def write_marts_and_export() -> DataFrame:
        totals = checkpointed(_compute_mart_totals(star_summary))
        marts = {
            MONTHLY_MART: build_monthly_mart(totals),
            QUARTERLY_MART: build_quarterly_mart(totals),
        }
        stored_marts = run_concurrently(
            spark,
            [partial(store_table, mart, folder, name) for name, mart in marts.items()],
        )
        tables = {table.name: star[table] for table in STAR_TABLES} | dict(
            zip(marts, stored_marts)
        )
        export_tables(spark, tables, f"{folder}/export")
        return _summarize_by_quarter(totals)

    violations = {"amounts_fit_columns": star.as_stored(OVERSIZED_AMOUNTS_TABLE)}
    write_report = partial(
        write_quality_report,
        star,
        f"{folder}/quality",
        months,
        violations,
        star_summary,
    )
    summary, checks = run_concurrently(spark, [write_marts_and_export, write_report])
    return report_failures(summary, failed_checks(checks), strict)


def write_star(inputs: Star, folder: str) -> Star:
    """Copy the dimensions and control totals, derive the fact tables, and return the written star schema.

    Each month, a product's good units are added to its stock, which is allocated to that month's orders in FIFO
    order. Allocated units ship on the promised date. Shipments reported by order entry are ignored.
    """
    spark = inputs.spark
    inputs = inputs.replace(
        supply_plan=inputs.known(inputs[SUPPLY_PLAN], CALENDAR, PRODUCTS)
    )
    written_tables, overflow_dfs = {}, []

    def store(table: Table, df: DataFrame) -> DataFrame:
        written_tables[table.name] = store_declared(df, folder, table)
        return written_tables[table.name]

    def store_with_overflow_check(table: Table, df: DataFrame) -> DataFrame:
        written_tables[table.name], overflow_df = write_with_overflow_check(
            df, folder, table
        )
        overflow_dfs.append(overflow_df)
        return written_tables[table.name]

    (orders, rejected_orders), warehouse_capacity, production, *_ = run_concurrently(
        spark,
        [
            partial(screen_orders, inputs, *DIMENSIONS),
            partial(warehouse_space, inputs),
            partial(store, PRODUCTION, production_rows(clean_plan(inputs))),
            *[
                partial(store, table, inputs[table])
                for table in (*DIMENSIONS, CONTROLS)
            ],
        ],
    )

    def write_inventory_and_sales() -> None:
        inventory = store_with_overflow_check(
            INVENTORY, inventory_rows(inputs, orders, production, warehouse_capacity)
        ).where("shipped_qty > 0")
        supply = inventory.select("month_key", "product_key", "shipped_qty").toDF(
            ORDERS.month, "product_key", "supply_qty"
        )
        allocated = allocate_in_order(
            orders,
            supply,
            by=[ORDERS.month, "product_key"],
            queue=["order_date", "order_id"],
        )
        shipped_date = when(
            col("allocated_qty") > 0, date_add("order_date", "promise_days")
        )
        shipped = allocated.withColumns(
            {"shipped_qty": col("allocated_qty"), "shipped_date": shipped_date}
        )
        store_with_overflow_check(ORDERS, derive_sales_rows(inputs, shipped))
        written_tables[OVERSIZED_AMOUNTS_TABLE] = store_table(
            union_by_name(overflow_dfs), folder, OVERSIZED_AMOUNTS_TABLE
        )

    def write_ledger() -> None:
        controls = cash_controls(inputs).fillna(UNMAPPED, "flow_category")
        store(
            LEDGER,
            ledger_rows(inputs, controls, quarterly_sales_pattern(inputs, orders)),
        )

    run_concurrently(
        spark,
        [
            write_inventory_and_sales,
            write_ledger,
            partial(write_table, rejected_orders, folder, REJECTED_ORDERS_TABLE),
        ],
    )
    return inputs.replace(**written_tables)


def _compute_mart_totals(summary: StarSummary) -> DataFrame:
    """Return the calendar joined with the monthly mart totals and ending inventory quantity."""
    amount_columns = ("ending_inventory_value", *CASH_TOTALS)
    months = monthly_totals(
        summary.rolled_up, *PRODUCTION_TOTALS, *amount_columns, "ending_inventory_qty"
    )
    sales = summary.orders.months.select("date_key", *SALES_TOTALS)
    # Re-aggregating sums widens the decimal type, so cast back to the type the marts store.
    return join_totals_to_spine(months, ["date_key"], sales).withColumns(
        {name: money(name) for name in amount_columns}
    )


def _summarize_by_quarter(months: DataFrame) -> DataFrame:
    total_columns = (
        "order_lines",
        "net_sales",
        "ordered_qty",
        "shipped_qty",
        "good_units",
        "ending_inventory_qty",
    )
    quarter_end_qty = when(
        col("month_in_quarter") == MONTHS_PER_QUARTER, col("ending_inventory_qty")
    ).otherwise(0)
    quarters = sum_by_quarter(
        months.withColumn("ending_inventory_qty", quarter_end_qty),
        *total_columns,
        "net_cashflow",
    )
    return quarters.select("quarter_seq", *total_columns, closing_cash("quarter_seq"))


def dataset_export(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Export the star schema to CSV with a manifest, and return per-column counts and checksums of the exported files.

    A column fails validation if its metrics differ from the source's. Source metrics are observed during the write.
    """
    star = Star.open(spark, source)
    folder = output_folder(spark, "export", output)
    observations = {table: Observation() for table in STAR_TABLES}

    def observe_checksums(table: Table) -> DataFrame:
        return star[table].observe(
            observations[table],
            array(*map(expr, _column_checksum_exprs(table))).alias("figures"),
        )

    export_tables(
        spark, {table.name: observe_checksums(table) for table in STAR_TABLES}, folder
    )
    exported_tables = {
        table.name: read_csv(spark, export_path(folder, table.name), table.schema)
        for table in STAR_TABLES
    }
    checksums = checkpointed(compute_column_checksums(Star(spark, **exported_tables)))
    checksum_rows = checksums.collect()

    def get_source_checksums(table: Table) -> list[Row]:
        if any(row.row_count for row in checksum_rows if row.table_name == table.name):
            return observations[table].get["figures"]
        # Spark prunes empty relations from the plan along with their observed metrics, so compute them directly.
        return aggregate_to_rows(star[table], _column_checksum_exprs(table)).collect()

    mismatches = sorted(
        set(checksum_rows).difference(*map(get_source_checksums, STAR_TABLES))
    )
    return report_failures(
        checksums,
        [
            f"{row.table_name}.{row.column_name} reads back changed"
            for row in mismatches
        ],
        strict,
    )


def compute_column_checksums(star: Star) -> DataFrame:
    """Return each column's row count, non-empty count and checksum (sum of values, epoch days or string lengths)."""
    checksums = union_by_name(
        aggregate_to_rows(star[table], _column_checksum_exprs(table))
        for table in STAR_TABLES
    )
    return checksums.toDF(
        "table_name",
        "column_name",
        "column_position",
        "row_count",
        "filled_count",
        "checksum",
    )


def _column_checksum_exprs(table: Table) -> list[str]:
    """Return one SQL struct of aggregates per column, each producing a row of `compute_column_checksums`."""

    def build_struct_expr(position: int, name: str) -> str:
        numeric_expr = {
            "string": f"nullif(length({name}), 0)",
            "date": f"unix_date({name})",
        }.get(table.columns[name], name)
        summand = (
            f"CAST({name} AS decimal(19,0))"
            if table.columns[name] == "bigint"
            else numeric_expr
        )
        checksum = f"CAST(coalesce(sum({summand}), 0) AS decimal(38,4))"
        return f"struct('{table.name}', '{name}', {position}, count(*), count({numeric_expr}), {checksum})"

    return [
        build_struct_expr(position, name)
        for position, name in enumerate(table.columns, start=1)
    ]
