"""Build the receivables ledger by applying customer payments to billed orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starledger.concurrency import run_concurrently
from starledger.functions.numbers import money, clip_negative, or_zero
from starledger.functions.rules import first_failed_rule
from starledger.model import ORDERS, PAYMENTS
from starledger.operators.joins import lookup_join, merge_by_key, union_by_name
from starledger.operators.ordering import running_sum
from starledger.quality.outcome import report_failures
from starledger.reports.receivables import (
    BILL_FIELDS,
    BILLABLE_CONDITION,
    PAYMENT_FIELDS,
    daily_payments,
)
from starledger.sources.tables import store_table, write_json_document, write_table
from starledger.sources.workspace import checkpointed, output_folder
from starledger.star import Source, Star


def apply_customer_payments(
    spark: SparkSession, source: Source, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return the receivables ledger, with each order's billed amount, paid amount and settlement date.

    Ids must match exactly. If an order has conflicting bills, the lowest is kept and the rest are written to
    `conflicting_bills`. Payments missing an order id, date or amount are quarantined in `incomplete_payments`.
    `money_check.json` reconciles the applied, unapplied and quarantined amounts against total payments. Each run
    overwrites all four outputs.
    """
    star = Star.open(spark, source)
    folder = output_folder(spark, "receivables", output)
    bill = struct(*BILL_FIELDS).alias("bill")
    bill_versions = (
        star[ORDERS].where(BILLABLE_CONDITION).select("order_id", bill).distinct()
    )
    lowest_bills = bill_versions.groupBy("order_id").agg(
        F.min("bill").alias("lowest"), count("*").alias("versions")
    )
    bills, payments = run_concurrently(
        spark, [partial(checkpointed, df) for df in (lowest_bills, star.once(PAYMENTS))]
    )

    rejected_bills = lookup_join(
        bill_versions, bills.where("versions > 1"), ORDERS.key
    ).where("bill != lowest")
    conflicting_bills = rejected_bills.select(
        "order_id", "bill.*", lit("order_has_lower_bill").alias("reason")
    )
    reason = first_failed_rule(
        {f"no_{name}": isnotnull(name) for name in PAYMENT_FIELDS}
    )
    incomplete_payments = payments.withColumn("reason", reason).where(
        isnotnull("reason")
    )
    ledger, quarantined_payments, _ = run_concurrently(
        spark,
        [
            partial(
                store_table,
                _build_ledger(bills, daily_payments(payments)),
                folder,
                "receivables_ledger",
            ),
            partial(store_table, incomplete_payments, folder, "incomplete_payments"),
            partial(write_table, conflicting_bills, folder, "conflicting_bills"),
        ],
    )

    reconciliation = checkpointed(
        _reconcile_payments(payments, ledger, quarantined_payments)
    )
    write_json_document(reconciliation, f"{folder}/money_check.json")
    gap = reconciliation.first()["gap"]
    return report_failures(
        ledger, [f"{gap} of the payments is unaccounted for"] if gap else [], strict
    )


def _build_ledger(bills: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Build one ledger row per order. Payments are pre-aggregated, so the windows process one row per order and day."""
    due_date = date_add("lowest.shipped_date", "lowest.payment_term_days").alias(
        "due_date"
    )
    events = union_by_name(
        [
            bills.select("order_id", col("lowest.net_sales").alias("billed"), due_date),
            daily_totals,
        ]
    )
    order_window = Window.partitionBy("order_id")
    # The bill row has a null paid_date, so it sorts before the payments.
    running_balance = running_sum(
        or_zero("billed") - or_zero("amount"), order_window.orderBy("paid_date")
    )
    last_outstanding_date = F.max(when(col("owed") > 0, col("paid_date"))).over(
        order_window
    )
    is_settled = isnull("last_owing") | (col("paid_date") > col("last_owing"))
    totals = (
        events.withColumn("owed", running_balance)
        .withColumn("last_owing", last_outstanding_date)
        .groupBy("order_id")
        .agg(
            money(or_zero(F.sum("billed"))).alias("billed_amount"),
            F.max("due_date").alias("due_date"),
            or_zero(F.sum("payments")).alias("payment_count"),
            money(or_zero(F.sum("amount"))).alias("paid_amount"),
            when(count("billed") > 0, F.min(when(is_settled, col("paid_date")))).alias(
                "settled_date"
            ),
        )
    )
    balance = col("billed_amount") - col("paid_amount")
    status = (
        when(col("billed_amount") == 0, "Unapplied")
        .when(balance < 0, "Overpaid")
        .when(balance == 0, "Paid")
        .when(col("paid_amount") > 0, "Part paid")
        .otherwise("Unpaid")
    )
    return totals.select(
        *totals.columns[:-1],
        money(balance).alias("balance"),
        status.alias("payment_status"),
        "settled_date",
        when(
            isnotnull("settled_date"),
            clip_negative(datediff("settled_date", "due_date")),
        ).alias("days_late"),
    )


def _reconcile_payments(
    payments: DataFrame, ledger: DataFrame, quarantined_payments: DataFrame
) -> DataFrame:
    totals = [
        payments.selectExpr("sum(amount) AS received"),
        ledger.selectExpr(
            "sum(paid_amount) FILTER (WHERE payment_status != 'Unapplied') AS applied",
            "sum(paid_amount) FILTER (WHERE payment_status = 'Unapplied') AS unapplied",
        ),
        quarantined_payments.selectExpr("sum(amount) AS set_aside"),
    ]
    return (
        merge_by_key([], totals)
        .fillna(0)
        .selectExpr("*", "received - applied - unapplied - set_aside AS gap")
    )
