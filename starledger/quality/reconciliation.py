"""Reconciliation checks: facts against control totals, facts against each other, and reports against each other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from starledger.functions.labels import (
    THRESHOLDS,
    Thresholds,
    map_code,
    fill_unmapped,
    pass_or_fail,
)
from starledger.functions.numbers import CENT, ColumnOrName, column, money, or_zero
from starledger.functions.periods import month_index
from starledger.model import (
    CALENDAR,
    CONTROLS,
    FACTS,
    INVENTORY,
    LEDGER,
    ORDERS,
    PRODUCTION,
    PRODUCTS,
    Table,
)
from starledger.operators.joins import join_totals_to_spine, merge_by_key, union_by_name
from starledger.operators.ordering import exclusive_running_sum
from starledger.quality.constraints import INVENTORY_BALANCE_DIFF
from starledger.reports.kpis import (
    CASH_TOTALS,
    PRODUCTION_TOTALS,
    SALES_TOTALS,
    mart_kpis,
    view_kpis,
)
from starledger.reports.totals import closing_cash, ledger_totals, monthly_totals
from starledger.sources.workspace import checkpointed
from starledger.star import Source, Star

_RATIO_TOLERANCE = Decimal("0.0001")
KPI_TOLERANCES = {
    "net_sales": CENT,
    "gross_profit": CENT,
    "closing_cash": CENT,
    "gross_margin": _RATIO_TOLERANCE,
    "fill_rate": _RATIO_TOLERANCE,
    "on_time_order_rate": _RATIO_TOLERANCE,
    "capacity_utilization": _RATIO_TOLERANCE,
}


def is_within_tolerance(
    actual: ColumnOrName, expected: ColumnOrName, tolerance: Column | Decimal = CENT
) -> Column:
    """Return whether the absolute difference is strictly below `tolerance`, or null if either value is null."""
    return F.abs(column(actual) - column(expected)) < tolerance


def sum_control_totals(control_kind: str, condition: Column | bool = True) -> Column:
    """Return an aggregate expression that sums the control totals of one kind that satisfy `condition`."""
    return F.sum(when((col("control_kind") == control_kind) & condition, col("amount")))


def check_control_totals(
    spark: SparkSession, source: Source, tolerance: Decimal = CENT
) -> DataFrame:
    """Reconcile sales per family, cash per category and row counts per fact with the quarterly control totals."""
    star = Star.open(spark, source)
    row_count = count("*").alias("rows")
    sales_df = (
        star.label(star[ORDERS], "quarter_seq")
        .groupBy("quarter_seq", "product_key")
        .agg(row_count, F.sum("net_sales").alias("total"))
        .join(star[PRODUCTS], "product_key", "left")
    )
    cash_df = (
        star[LEDGER]
        .groupBy("date_key", "flow_category")
        .agg(row_count, F.sum("signed_amount").alias("total"))
    )
    actual_dfs = [
        _to_control_format(sales_df, ORDERS, sales="product_family"),
        _to_control_format(
            star.label(cash_df, "quarter_seq"), LEDGER, cash="flow_category"
        ),
        *[
            _to_control_format(
                star.label(
                    star[fact].groupBy("month_key").agg(row_count), "quarter_seq"
                ),
                fact,
            )
            for fact in (PRODUCTION, INVENTORY)
        ],
    ]
    controls_df = star[CONTROLS].where(
        col("control_kind").isin("sales", "cash", "rows")
    )
    return (
        union_by_name([*actual_dfs, controls_df])
        .groupBy(
            "quarter_seq",
            "control_kind",
            fill_unmapped("member_code").alias("member_code"),
        )
        .agg(
            money(or_zero(F.sum("actual"))).alias("actual_value"),
            or_zero(F.sum("amount")).alias("expected_value"),
        )
        .join(star.quarters().select("quarter_seq"), "quarter_seq")
        .withColumns(
            {
                "difference": money(col("actual_value") - col("expected_value")),
                "status": pass_or_fail(
                    is_within_tolerance("actual_value", "expected_value", tolerance)
                ),
            }
        )
    )


def _to_control_format(
    totals_df: DataFrame, fact: Table, **member_col_by_kind: str
) -> DataFrame:
    """Unpivot a fact's partial aggregates into the control totals layout.

    The member code is the fact's name for `rows`, and the value of each control kind's member column for `total`.
    """
    stack_args = [lit("rows"), lit(fact.name), money("rows")]
    for control_kind, member_col in member_col_by_kind.items():
        stack_args += [lit(control_kind), col(member_col), money("total")]
    stack_expr = stack(lit(1 + len(member_col_by_kind)), *stack_args)
    return totals_df.select(
        "quarter_seq", stack_expr.alias("control_kind", "member_code", "actual")
    )


def check_cash_rollforward(
    spark: SparkSession, source: Source, tolerance: Decimal = CENT
) -> DataFrame:
    """Reconcile the ledger's cash roll-forward with the opening and closing control balances.

    A missing ledger entry fails its own quarter and every later one.
    """
    balances_df = quarters_with_control_cash(Star.open(spark, source)).select(
        "quarter_seq",
        money(
            exclusive_running_sum("net_cashflow", Window.orderBy("quarter_seq"))
        ).alias("opening_cash"),
        col("cash_inflow").alias("inflow"),
        col("cash_outflow").alias("outflow"),
        col("net_cashflow").alias("net_flow"),
        closing_cash("quarter_seq"),
        "stated_opening",
        "stated_closing",
    )
    is_reconciled = is_within_tolerance(
        "opening_cash", "stated_opening", tolerance
    ) & is_within_tolerance("closing_cash", "stated_closing", tolerance)
    return balances_df.withColumn("reconciliation_status", pass_or_fail(is_reconciled))


def quarters_with_control_cash(star: Star) -> DataFrame:
    """Return ledger totals for every quarter, with the opening and closing control balances where available."""
    control_balances_df = (
        star[CONTROLS]
        .groupBy("quarter_seq")
        .agg(
            sum_control_totals("opening").alias("stated_opening"),
            sum_control_totals("closing").alias("stated_closing"),
        )
    )
    quarterly_df = join_totals_to_spine(
        star.quarters(), ["quarter_seq"], ledger_totals(star, *CASH_TOTALS)
    )
    return quarterly_df.join(control_balances_df, "quarter_seq", "left")


def check_inventory_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory snapshots that don't balance or don't carry over the previous month's ending quantity."""
    product_window = Window.partitionBy("product_key").orderBy("month_key")
    is_consecutive_month = (
        month_index("month_key") - month_index(lag("month_key").over(product_window))
        == 1
    )
    prev_ending_qty = when(
        is_consecutive_month, lag("ending_inventory_qty").over(product_window)
    )
    return (
        Star.open(spark, source)
        .once(INVENTORY)
        .select(
            "month_key",
            "product_key",
            expr(INVENTORY_BALANCE_DIFF).alias("balance_diff"),
            (col("beginning_inventory_qty") - prev_ending_qty).alias("carry_diff"),
        )
        .where("balance_diff IS DISTINCT FROM 0 OR carry_diff <> 0")
    )


def check_period_coverage(
    spark: SparkSession, source: Source, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Report each fact's month and quarter coverage, and the number of quarters that close below the cash floor."""
    star = Star.open(spark, source)
    row_counts_df = union_by_name(
        star[fact]
        .groupBy(lit(fact.name).alias("table_name"), col(fact.month).alias("date_key"))
        .agg(
            count("*").alias("rows"),
            *([F.sum("signed_amount").alias("flow")] if fact is LEDGER else []),
        )
        for fact in FACTS
    )
    month_spine_df = star[CALENDAR].select(
        explode(lit([fact.name for fact in FACTS])).alias("table_name"),
        "date_key",
        "month_label",
        "quarter_seq",
    )
    in_calendar = col("quarter_seq").isNotNull()
    has_rows = col("rows").isNotNull()
    is_covered = in_calendar & has_rows
    month_label = col("month_label")
    # The default range frame includes all rows of the current quarter, so every month gets its quarter-end balance.
    quarter_window = Window.partitionBy("table_name").orderBy("quarter_seq")
    quarter_end_balance = or_zero(
        F.sum(when(in_calendar, col("flow"))).over(quarter_window)
    )

    def count_distinct_quarters(condition: Column) -> Column:
        return size(collect_set(when(condition, col("quarter_seq"))))

    quarters_below_floor = count_distinct_quarters(
        col("balance") < thresholds.cash_floor
    )
    return (
        merge_by_key(["table_name", "date_key"], [month_spine_df, row_counts_df])
        .withColumn("balance", quarter_end_balance)
        .groupBy("table_name")
        .agg(
            F.min(when(is_covered, month_label)).alias("first_month"),
            F.max(when(is_covered, month_label)).alias("last_month"),
            count_if(is_covered).cast("int").alias("months_covered"),
            count_distinct_quarters(is_covered).alias("quarters_covered"),
            array_join(
                sort_array(collect_list(when(~has_rows, month_label))), ","
            ).alias("missing_months"),
            or_zero(F.sum(when(~in_calendar, col("rows")))).alias("rows_outside"),
            when(col("table_name") == LEDGER.name, quarters_below_floor).alias(
                "quarters_not_stable"
            ),
        )
    )


def reconcile_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months and products where orders, inventory and production don't match, or a snapshot is missing."""
    star = Star.open(spark, source)
    key_cols = list(INVENTORY.key)
    order_totals_df = (
        star[ORDERS]
        .distinct()
        .dropna(subset=["order_date_key", "product_key"])
        .groupBy(col("order_date_key").alias("month_key"), "product_key")
        .agg(F.sum("ordered_qty").alias("ordered"), F.sum("shipped_qty").alias("sent"))
    )
    dfs_by_flag = {
        "has_orders": order_totals_df,
        "has_inventory": star[INVENTORY].select(
            *key_cols, "demand_qty", "shipped_qty", "production_receipts_qty"
        ),
        "has_production": star[PRODUCTION].select(*key_cols, "actual_good_units"),
    }
    # Duplicate snapshots are identical in every column, so merging by key also deduplicates them.
    return (
        merge_by_key(
            key_cols,
            [
                df.withColumn(flag_col, lit(True))
                for flag_col, df in dfs_by_flag.items()
            ],
        )
        .select(
            *key_cols,
            (or_zero("ordered") - or_zero("demand_qty")).alias("demand_gap"),
            (or_zero("sent") - or_zero("shipped_qty")).alias("shipment_gap"),
            (or_zero("actual_good_units") - or_zero("production_receipts_qty")).alias(
                "receipt_gap"
            ),
            *[isnotnull(flag_col).alias(flag_col) for flag_col in dfs_by_flag],
        )
        .where(
            "demand_gap <> 0 OR shipment_gap <> 0 OR receipt_gap <> 0 OR NOT has_inventory OR NOT has_production"
        )
    )


def reconcile_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the management view with the monthly mart for each month and KPI."""
    measures = (
        *SALES_TOTALS,
        "stored_profit",
        "flagged_lines",
        *PRODUCTION_TOTALS,
        "produced_units",
        "net_cashflow",
    )
    monthly_df = checkpointed(monthly_totals(Star.open(spark, source), *measures))
    reports = {
        "view": monthly_df.withColumns(view_kpis()),
        "mart": monthly_df.withColumns(mart_kpis()),
    }
    return compare_reports(reports, ["date_key"], KPI_TOLERANCES)


def compare_reports(
    reports: Mapping[str, DataFrame],
    key_cols: Sequence[str],
    tolerances: Mapping[str, Decimal],
) -> DataFrame:
    """Compare two named reports on the KPIs in `tolerances`, returning both values for each key and KPI.

    The comparison is null-safe. A key fails unless it appears exactly once in each report. Values are compared as
    decimals with a scale of 12, so floating-point error can't change the result when a difference equals the tolerance.
    """
    left_name, right_name = reports
    value_schema = "struct<compared: decimal(36,12), shown: double>"
    kpi_structs = [struct(kpi, kpi).cast(value_schema).alias(kpi) for kpi in tolerances]
    paired_df = (
        union_by_name(
            df.unpivot(list(key_cols), kpi_structs, "kpi", name)
            for name, df in reports.items()
        )
        .groupBy(*key_cols, "kpi")
        .agg(
            *[F.max(name).alias(name) for name in reports],
            ((count(left_name) == 1) & (count(right_name) == 1)).alias("is_pair"),
        )
    )
    left_value, right_value = (col(name)["compared"] for name in reports)
    is_match = is_within_tolerance(
        left_value, right_value, map_code("kpi", tolerances)
    ) | left_value.eqNullSafe(right_value)
    return paired_df.select(
        *key_cols,
        "kpi",
        *[col(name)["shown"].alias(f"{name}_value") for name in reports],
        pass_or_fail(col("is_pair") & is_match).alias("status"),
    )
