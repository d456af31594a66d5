"""Acceptance check suites for a build, a warehouse load, a workbook and a release.

Each suite first collects its metrics into a single row, so its checks share table scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from starledger.concurrency import run_concurrently
from starledger.functions.labels import pass_or_fail
from starledger.functions.numbers import indicator, money, or_zero
from starledger.functions.rules import breaks
from starledger.model import (
    CALENDAR,
    CHANNELS,
    CONTROLS,
    INVENTORY,
    LEDGER,
    ORDERS,
    PRODUCTION,
    PRODUCTS,
    REGIONS,
    STAR_TABLES,
    Table,
)
from starledger.operators.joins import join_totals_to_spine, merge_by_key
from starledger.quality.constraints import INVENTORY_BALANCE_DIFF, ROW_RULES
from starledger.quality.outcome import report_failures, failed_checks
from starledger.quality.reconciliation import (
    is_within_tolerance,
    quarters_with_control_cash,
    sum_control_totals,
)
from starledger.reports.executive import findings
from starledger.reports.kpis import CASH_TOTALS, SALES_TOTALS
from starledger.reports.totals import (
    OrderSummary,
    aggregates,
    quarterly_totals,
    summarise_orders,
)
from starledger.sources.csv_export import write_csv
from starledger.sources.tables import write_json_document
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star

CALENDAR_MONTHS = 42
FAMILIES = ("L", "H")

_BALANCE_CHECK_COUNTS = {
    "unbalanced": f"count_if({INVENTORY_BALANCE_DIFF} <> 0)",
    "incomplete_snapshots": f"count_if({INVENTORY_BALANCE_DIFF} IS NULL)",
}

# Per table: the expressions that the build's checks, findings and marts group or filter by, and the columns they sum.
_ROLLUPS = {
    PRODUCTION: (
        ["month_key"],
        ["actual_good_units", "defect_units", "capacity_allocated_units"],
    ),
    INVENTORY: (["month_key"], ["inventory_value", "ending_inventory_qty"]),
    LEDGER: (
        ["date_key", "quarter_seq", "flow_direction"],
        ["amount", "signed_amount"],
    ),
    CONTROLS: (
        ["quarter_seq", "control_kind", "member_code", "amount > 0 AS is_positive"],
        ["amount"],
    ),
}


class StarSummary(NamedTuple):
    """Order totals, plus the star schema with its other fact tables and control totals pre-aggregated by period.

    Rollups keep the source column names, so sums match the source tables. `row_count` is the number of source rows.
    """

    orders: OrderSummary
    rolled_up: Star


def summarise_star(star: Star) -> StarSummary:
    """Compute the aggregates for checks, findings and marts in one scan of each fact table and the control totals."""
    rules = ROW_RULES[ORDERS]
    has_valid_values = " AND ".join(
        rules[name]
        for name in ("ordered_positive", "sales_positive", "cogs_not_negative")
    )
    order_aggs = [
        *aggregates(ORDERS, *SALES_TOTALS),
        count_if(breaks(has_valid_values)).alias("bad_values"),
        count_if(breaks(rules["shipped_in_range"])).alias("bad_shipments"),
    ]

    def roll_up(table: Table) -> DataFrame:
        grain, sum_columns = _ROLLUPS[table]
        count_exprs = {
            "row_count": "count(*)",
            **(_BALANCE_CHECK_COUNTS if table is INVENTORY else {}),
        }
        agg_exprs = {name: f"sum({name})" for name in sum_columns} | count_exprs
        grouped = star[table].groupBy(*map(F.expr, grain))
        return checkpointed(
            grouped.agg(*[F.expr(expr).alias(name) for name, expr in agg_exprs.items()])
        )

    tasks = [
        partial(summarise_orders, star, *order_aggs),
        *[partial(roll_up, table) for table in _ROLLUPS],
    ]
    orders, *rollups = run_concurrently(star.spark, tasks)
    return StarSummary(
        orders, star.replace(**{table.name: df for table, df in zip(_ROLLUPS, rollups)})
    )


def quality_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months: int = CALENDAR_MONTHS,
    strict: bool = False,
) -> DataFrame:
    """Run the build checks, write the results with the nested quality report and findings, and return the results."""
    checks = write_quality_report(
        Star.open(spark, source), output_folder(spark, "quality", output), months
    )
    return report_failures(checks, failed_checks(checks), strict)


def write_quality_report(
    star: Star,
    folder: str,
    months: int = CALENDAR_MONTHS,
    breaches: Mapping[str, DataFrame] | None = None,
    summary: StarSummary | None = None,
) -> DataFrame:
    """Write `quality_report.json`, `findings.json` and `checks.csv` (failures first), and return the checks.

    `breaches` adds checks that pass if their table is empty. All totals and counts come from the star's `summary`,
    which is made unless it is given. Beyond that, only the orders are scanned, for their distinct ids.
    """
    spark, (orders, rolled_up) = star.spark, summary or summarise_star(star)
    sections = (
        _run_build_checks(rolled_up, orders, months, breaches or {}),
        findings(rolled_up, orders),
        _table_stats(rolled_up, orders),
    )
    checks, findings_df, table_stats = run_concurrently(
        spark, [partial(checkpointed, section) for section in sections]
    )
    check_struct = struct("status", "check_name", "actual_value", "expected_value")
    check_summary = checks.agg(
        sort_array(collect_list(check_struct)).alias("checks"),
        pass_or_fail(bool_and(col("status") == "PASS")).alias("overall_status"),
    )
    report = merge_by_key(
        [],
        [table_stats, check_summary, findings_df.select(struct("*").alias("findings"))],
    )
    sorted_checks = checks.coalesce(1).sortWithinPartitions("status", "check_name")
    run_concurrently(
        spark,
        [
            partial(write_json_document, report, f"{folder}/quality_report.json"),
            partial(write_json_document, findings_df, f"{folder}/findings.json"),
            partial(write_csv, sorted_checks, f"{folder}/checks.csv"),
        ],
    )
    return checks


def _run_build_checks(
    star: Star, orders: OrderSummary, months: int, breaches: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the build checks on a rolled-up star schema. Empty sums count as 0, and null operands as violations."""
    is_cash_reconciled = or_zero("stated_opening") + col("net_cashflow") == or_zero(
        "stated_closing"
    )
    metrics = _collect_metrics(
        star,
        FAMILIES,
        _sales_metrics(star, orders.products, FAMILIES, "bad_values", "bad_shipments"),
        star[INVENTORY].agg(
            *[F.sum(name).alias(name) for name in _BALANCE_CHECK_COUNTS]
        ),
        *[df.agg(count("*").alias(name)) for name, df in breaches.items()],
        quarters_with_control_cash(star).agg(
            count_if(~is_cash_reconciled).alias("unreconciled_quarters")
        ),
    )
    comparisons = {
        "date_rows": ("months", str(months)),
        "date_key_unique": ("distinct_months", "months"),
        "order_id_unique": ("distinct_orders", "order_lines"),
        "positive_order_values": ("bad_values", "0"),
        "shipment_not_above_order": ("bad_shipments", "0"),
        **_total_comparisons(FAMILIES),
        "quarter_cash_reconciliation": ("unreconciled_quarters", "0"),
        "production_inventory_balance": ("unbalanced + incomplete_snapshots", "0"),
        **{name: (name, "0") for name in breaches},
    }
    return _compare_metrics(metrics.fillna(0), comparisons)


def warehouse_quality_checks(
    spark: SparkSession,
    source: Source,
    months: int = CALENDAR_MONTHS,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Check warehouse totals, duplicates, inventory balance and orphan keys, ranking failures first. Empty sums fail."""
    star = Star.open(spark, source)
    orders = star.mark_known(star[ORDERS], CALENDAR, CHANNELS, REGIONS)
    matched_count = count_if(
        col("in_dim_date") & col("in_dim_channel") & col("in_dim_region")
    )
    sales = _sales_metrics(
        star,
        _aggregate_by_product(orders, matched_count.alias("placed")),
        families,
        "placed",
    )
    comparisons = {
        "dim_date_row_count": ("months", str(months)),
        **_total_comparisons(families),
        "duplicate_order_ids": ("order_lines - distinct_orders", "0"),
        "invalid_inventory_balance": ("unbalanced", "0"),
        "orphan_dimension_keys": ("order_lines - catalogued_placed", "0"),
    }
    checks = _compare_metrics(
        _collect_metrics(star, families, sales, _balance_metrics(star)), comparisons
    )
    return checks.withColumn(
        "position", row_number().over(Window.orderBy("status", "check_name"))
    )


def workbook_checks(
    spark: SparkSession, source: Source, families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Check workbook totals, order ID uniqueness, product mapping and balances. Empty sums count as 0."""
    star = Star.open(spark, source)
    comparisons = {
        **_total_comparisons(families),
        "order_id_unique": ("distinct_orders", "order_lines"),
        "unmapped_products": ("order_lines - catalogued_order_lines", "0"),
        "inventory_balance": ("unbalanced + incomplete_snapshots", "0"),
        "quarters_with_cash_balance": ("closed_quarters", "quarters"),
    }
    sales = _sales_metrics(star, _aggregate_by_product(star[ORDERS]), families)
    cash = quarters_with_control_cash(star).selectExpr(
        "count(stated_closing) AS closed_quarters", "count(*) quarters"
    )
    return _compare_metrics(
        _collect_metrics(star, families, sales, cash, _balance_metrics(star)).fillna(0),
        comparisons,
    )


def release_gate(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Check release readiness: every table must have rows, and every quarter must reconcile to its control totals.

    A missing table is treated as empty so that it doesn't mask other failures.
    """
    star = Star.open(spark, source)
    missing = [table for table in (*STAR_TABLES, CONTROLS) if table not in star]
    star = star.replace(
        **{table.name: spark.createDataFrame([], table.schema) for table in missing}
    )
    empty_flags = run_concurrently(
        spark, [star[table].isEmpty for table in STAR_TABLES]
    )
    failures = [f"{table.name} is missing" for table in missing]
    failures += [
        f"{t.name} is empty"
        for t, is_empty in zip(STAR_TABLES, empty_flags)
        if is_empty and t not in missing
    ]

    member_code = col("member_code")
    comparisons = {
        "order_row_gap": (
            "order_lines",
            sum_control_totals("rows", member_code == ORDERS.name),
        ),
        "production_row_gap": (
            "production_rows",
            sum_control_totals("rows", member_code == PRODUCTION.name),
        ),
        "inventory_row_gap": (
            "inventory_rows",
            sum_control_totals("rows", member_code == INVENTORY.name),
        ),
        "cash_row_gap": (
            "entry_count",
            sum_control_totals("rows", member_code == LEDGER.name),
        ),
        "sales_gap": ("net_sales", sum_control_totals("sales")),
        "cash_gap": ("net_cashflow", sum_control_totals("cash")),
    }
    control_totals = (
        star[CONTROLS]
        .groupBy("quarter_seq")
        .agg(*[control.alias(name) for name, (_, control) in comparisons.items()])
    )
    quarters = join_totals_to_spine(
        quarterly_totals(star, *[actual for actual, _ in comparisons.values()]),
        ["quarter_seq"],
        control_totals,
    )
    all_pass = F.max("failed_checks").over(Window.partitionBy()) == 0
    results = checkpointed(
        quarters.select(
            "quarter_seq",
            *[
                money(col(actual) - col(name)).alias(name)
                for name, (actual, _) in comparisons.items()
            ],
        )
        .withColumn(
            "failed_checks", sum(indicator(col(name) != 0) for name in comparisons)
        )
        .withColumn("status", pass_or_fail(col("failed_checks") == 0))
        .withColumn("release_status", pass_or_fail(all_pass & lit(not failures)))
    )
    for quarter in sorted(results.collect()):
        failures += [
            f"quarter {quarter.quarter_seq} {name} {quarter[name]}"
            for name in comparisons
            if quarter[name]
        ]
    return report_failures(results, failures, strict)


def _aggregate_by_product(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    return orders.groupBy("product_key").agg(
        *aggregates(ORDERS, "order_lines", "net_sales"), *extra_aggs
    )


def _sales_metrics(
    star: Star, product_totals: DataFrame, families: Sequence[str], *extra_counts: str
) -> DataFrame:
    """Aggregate product totals into one row: total and per-family sales, the order line count and `extra_counts`.

    Each count is also returned as `catalogued_<name>`, restricted to known products.
    """
    count_columns = ["order_lines", *extra_counts]
    family = col("product_family")
    return product_totals.join(star[PRODUCTS], "product_key", "left").agg(
        F.sum("net_sales").alias("sales"),
        *[
            F.sum(when(family == name, col("net_sales"))).alias(f"sales_{name}")
            for name in families
        ],
        *[or_zero(F.sum(name)).alias(name) for name in count_columns],
        *[
            or_zero(F.sum(when(family.isNotNull(), col(name)))).alias(
                f"catalogued_{name}"
            )
            for name in count_columns
        ],
    )


def _balance_metrics(star: Star) -> DataFrame:
    return star[INVENTORY].agg(
        *[F.expr(expr).alias(name) for name, expr in _BALANCE_CHECK_COUNTS.items()]
    )


def _collect_metrics(
    star: Star, families: Sequence[str], *extra_metrics: DataFrame
) -> DataFrame:
    """Combine the metrics shared across check suites with `extra_metrics` into a single row."""
    control_totals = star[CONTROLS].agg(
        sum_control_totals("sales").alias("stated_sales"),
        *[
            sum_control_totals("sales", col("member_code") == name).alias(
                f"stated_sales_{name}"
            )
            for name in families
        ],
        sum_control_totals("cash", col("amount") > 0).alias("stated_inflow"),
        (-sum_control_totals("cash", col("amount") < 0)).alias("stated_outflow"),
        sum_control_totals("cash").alias("stated_cash"),
    )
    shared_metrics = [
        star[CALENDAR].selectExpr(
            "count(*) AS months", "count(DISTINCT date_key) AS distinct_months"
        ),
        star[ORDERS].selectExpr("count(DISTINCT order_id) AS distinct_orders"),
        star[LEDGER].agg(*aggregates(LEDGER, *CASH_TOTALS)),
    ]
    return merge_by_key([], [control_totals, *shared_metrics, *extra_metrics])


def _total_comparisons(families: Sequence[str]) -> dict[str, tuple[str, str]]:
    return {
        "sales_total": ("sales", "stated_sales"),
        **{
            f"{name}_family_total": (f"`sales_{name}`", f"`stated_sales_{name}`")
            for name in families
        },
        "cash_inflow_total": ("cash_inflow", "stated_inflow"),
        "cash_outflow_total": ("cash_outflow", "stated_outflow"),
        "ending_cash": ("net_cashflow", "stated_cash"),
    }


def _compare_metrics(
    metrics: DataFrame, comparisons: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per check, evaluating its actual and expected SQL expressions against the metrics row."""
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            money(F.expr(actual)).alias("actual_value"),
            money(F.expr(expected)).alias("expected_value"),
        )
        for name, (actual, expected) in comparisons.items()
    ]
    checks = metrics.select(inline(array(*check_structs)))
    return checks.withColumn(
        "status", pass_or_fail(is_within_tolerance("actual_value", "expected_value"))
    )


def _table_stats(star: Star, orders: OrderSummary) -> DataFrame:
    """Return one row with the calendar coverage and each table's row count, given a rolled-up star schema."""
    coverage = struct(
        F.min("month_label").alias("start_month"),
        F.max("month_label").alias("end_month"),
        count("*").alias("months"),
        count_distinct("quarter_seq").alias("quarters"),
    )
    row_counts = [
        star[table].agg(
            (or_zero(F.sum("row_count")) if table in _ROLLUPS else count("*")).alias(
                table.name
            )
        )
        for table in STAR_TABLES
        if table is not ORDERS
    ]
    row_counts.append(
        orders.months.agg(or_zero(F.sum("order_lines")).alias(ORDERS.name))
    )
    merged = merge_by_key(
        [], [star[CALENDAR].agg(coverage.alias("coverage")), *row_counts]
    )
    return merged.select(
        "coverage", struct(*[table.name for table in STAR_TABLES]).alias("row_counts")
    )
