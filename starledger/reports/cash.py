"""Cash flow reports: inflows, outflows, running balances and cash risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starledger.functions.labels import THRESHOLDS, Thresholds, cash_risk_band
from starledger.functions.numbers import money, or_zero, ratio
from starledger.model import LEDGER
from starledger.operators.joins import join_totals_to_spine, enable_exchange_reuse
from starledger.operators.ordering import descending_sort_keys, with_running_sums
from starledger.reports.totals import closing_cash, ledger_totals
from starledger.star import Source, Star

# Default categories for `cash_use_summary`, in reporting order.
SPENDING_CATEGORIES = (
    "components",
    "tooling",
    "payroll",
    "promotion",
    "prototyping",
    "freight",
    "depot_rent",
    "bank_charges",
    "severance",
)


def cashflow_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly cash flow by direction and category, with each month's overall closing balance."""
    star = Star.open(spark, source)
    month_cols = ["month_start", "month_label", "quarter_seq", "business_quarter"]
    category_cols = ["flow_direction", "flow_category", "flow_category_cn"]
    totals_df = enable_exchange_reuse(
        star[LEDGER]
        .groupBy("date_key", *category_cols)
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("signed_amount").alias("signed_amount"),
        )
    )
    enriched_df = star.label(totals_df, *month_cols).select(
        "date_key", *month_cols, *category_cols, "amount", "signed_amount"
    )
    # The window and broadcast inputs stay small: one row per calendar month, regardless of the number of categories.
    monthly_df = enriched_df.groupBy("date_key").agg(
        F.sum("signed_amount").alias("net_cashflow")
    )
    return enriched_df.join(
        broadcast(monthly_df.select("date_key", closing_cash("date_key"))), "date_key"
    )


def cash_by_quarter(
    spark: SparkSession, source: Source, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return quarterly cash inflow and outflow, with the closing balance and its risk band.

    Uses the quarter and flow direction recorded on each ledger entry.
    """
    star = Star.open(spark, source)
    cashflow_df = ledger_totals(star, "cash_inflow", "cash_outflow")
    return (
        join_totals_to_spine(
            star.quarters().select("quarter_seq"), ["quarter_seq"], cashflow_df
        )
        .withColumn("net_cashflow", money(col("cash_inflow") - col("cash_outflow")))
        .select("*", closing_cash("quarter_seq"))
        .withColumn("cash_risk_band", cash_risk_band("closing_cash", thresholds))
    )


def cash_use_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Return outflow per category label, with its share and its cumulative share in descending order of amount."""
    outflows_df = outflow_by_label(Star.open(spark, source))
    amount = col("outflow_amount")
    sort_keys = [
        *descending_sort_keys(amount),
        isnull("flow_category_cn"),
        "flow_category_cn",
    ]
    return with_running_sums(
        outflows_df,
        order=sort_keys,
        before={"larger": amount},
        overall={"total": amount},
    ).select(
        *outflows_df.columns,
        ratio(amount, "total").alias("outflow_share"),
        ratio(col("larger") + or_zero(amount), "total").alias("cumulative_share"),
    )


def outflow_by_label(star: Star) -> DataFrame:
    return (
        _filter_outflows(star)
        .groupBy("flow_category_cn")
        .agg(F.sum("amount").alias("outflow_amount"))
    )


def cash_use_summary(
    spark: SparkSession, source: Source, categories: Sequence[str] = SPENDING_CATEGORIES
) -> DataFrame:
    """Return total outflow for each of `categories`, numbered in list order. Categories with no outflow get zero."""
    category_col = col("flow_category")
    category_structs = [
        struct(
            lit(category).alias("flow_category"),
            lit(position).alias("position"),
            or_zero(F.sum(when(category_col == category, col("amount")))).alias(
                "outflow_amount"
            ),
        )
        for position, category in enumerate(categories, start=1)
    ]
    outflows_df = _filter_outflows(Star.open(spark, source)).where(
        category_col.isin(*categories)
    )
    return outflows_df.agg(array(*category_structs).alias("lines")).select(
        inline("lines")
    )


def ledger_running_balance(
    spark: SparkSession, source: Source, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the running balance before and after each ledger entry, accumulated by transaction date.

    This exposes intra-month lows that month-end balances don't show.
    """
    entries_df = Star.open(spark, source)[LEDGER].select(
        "cashflow_id", "transaction_date", "signed_amount"
    )
    balances_df = with_running_sums(
        entries_df.dropna().distinct(),
        order=["transaction_date", "cashflow_id"],
        before={"earlier": "signed_amount"},
    )
    return balances_df.select(
        *entries_df.columns,
        money("earlier").alias("opening_cash"),
        money(col("earlier") + col("signed_amount")).alias("closing_cash"),
    ).withColumn("cash_risk_band", cash_risk_band("closing_cash", thresholds))


def _filter_outflows(star: Star) -> DataFrame:
    return star[LEDGER].where(
        (col("flow_direction") == "Outflow") & col("amount").isNotNull()
    )
