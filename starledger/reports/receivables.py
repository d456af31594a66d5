"""Accounts receivable reports. An order is billed in full when it ships and is due after its payment term."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    day,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from starledger.functions.numbers import money, clip_negative, or_zero, ratio
from starledger.functions.periods import month_key
from starledger.model import CALENDAR, CHANNELS, ORDERS, PAYMENTS, REGIONS
from starledger.operators.calendar import explode_by_month
from starledger.operators.joins import union_by_name
from starledger.operators.ordering import running_sum
from starledger.session import estimate_task_count
from starledger.star import Source, Star

# Inclusive upper bound, in days past due, of each ageing bucket except the oldest.
OVERDUE_LIMITS = (30, 60, 90)
# The filter for billable order rows, and the sort fields used to deduplicate an order's bills (the minimum is kept).
BILLABLE_CONDITION = "shipped_date IS NOT NULL AND shipped_qty > 0 AND net_sales > 0 AND payment_term_days >= 0"
BILL_FIELDS = ("net_sales", "shipped_date", "payment_term_days")
# Fields that must be non-null for a payment to be applied.
PAYMENT_FIELDS = ("order_id", "paid_date", "amount")


def receipts_due_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Return billings, receipts due and open receivables per channel and week, including weeks without activity."""
    events = array(
        struct(
            trunc("billed_on", "week").alias("week_start"),
            lit(True).alias("is_billing"),
        ),
        struct(
            trunc("due_on", "week").alias("week_start"), lit(False).alias("is_billing")
        ),
    )
    active_weeks = (
        _aggregate_billings(Star.open(spark, source))
        .select("channel_key", "amount", inline(events))
        .groupBy("channel_key", "week_start")
        .agg(
            or_zero(F.sum(when(col("is_billing"), col("amount")))).alias("billed"),
            or_zero(F.sum(when(~col("is_billing"), col("amount")))).alias("due"),
        )
    )
    week_window = Window.partitionBy("channel_key").orderBy("week_start")
    balances = active_weeks.withColumns(
        {
            "open_receivables": money(
                running_sum(col("billed") - col("due"), week_window)
            ),
            "days_to_next": coalesce(
                datediff(lead("week_start").over(week_window), "week_start"), lit(7)
            ),
        }
    )
    # Forward-fill each active week's balance into the inactive weeks that follow it.
    all_weeks = balances.withColumn(
        "days_later", explode(sequence(lit(0), col("days_to_next") - 7, lit(7)))
    )
    is_active = col("days_later") == 0
    return all_weeks.select(
        "channel_key",
        date_add("week_start", "days_later").alias("week_start"),
        money(when(is_active, col("billed")).otherwise(0)).alias("billed_amount"),
        money(when(is_active, col("due")).otherwise(0)).alias("due_amount"),
        "open_receivables",
    )


def receivables_ageing(
    spark: SparkSession, source: Source, overdue_limits: Sequence[int] = OVERDUE_LIMITS
) -> DataFrame:
    """Return each channel's month-end receivables, net of payments to date and bucketed by days past due.

    Bills and payments are defined as in `apply_customer_payments`, and a refund reopens a bill at its original due
    date. `credit_amount` covers prepayments, overpayments and payments with no matching bill, which have no channel.
    Open receivables minus credit therefore equal that job's balances as of the same date. `days_outstanding` expresses
    the open amount in days of the month's billings. A channel has a row for each month with activity or a non-zero
    order balance.
    """
    star = Star.open(spark, source)
    balance = col("balance")
    balance_intervals = (
        _monthly_order_balances(star)
        .groupBy("channel_key", "due_date", "moved_in", "until")
        .agg(
            *[F.sum(name).alias(name) for name in ("billed", "paid")],
            F.sum(clip_negative(balance)).alias("owed"),
            F.sum(clip_negative(-balance)).alias("credit"),
            count_if(balance > 0).alias("bills"),
        )
    )
    days_overdue = datediff("month_end", "due_date")
    bounds = sorted({0, *overdue_limits})
    buckets = {
        f"overdue_{low + 1}_to_{high}": days_overdue.between(low + 1, high)
        for low, high in pairwise(bounds)
    }
    buckets = {
        "not_overdue": days_overdue <= 0,
        **buckets,
        f"overdue_over_{bounds[-1]}": days_overdue > bounds[-1],
    }
    is_activity_month = col("moved_in") == col("month_key")
    amounts = {
        "billed_amount": when(is_activity_month, col("billed")),
        "collected_amount": when(is_activity_month, col("paid")),
        "credit_amount": col("credit"),
        "open_receivables": col("owed"),
        **{name: when(in_bucket, col("owed")) for name, in_bucket in buckets.items()},
    }
    sum_exprs = [
        money(or_zero(F.sum(amount))).alias(name) for name, amount in amounts.items()
    ]
    return (
        explode_by_month(balance_intervals, star[CALENDAR], "moved_in", "until")
        .groupBy(col("month_key").alias("date_key"), "channel_key", "month_end")
        .agg(*sum_exprs, F.sum("bills").alias("open_bills"))
        .withColumn(
            "days_outstanding",
            ratio("open_receivables", "billed_amount") * day("month_end"),
        )
        .drop("month_end")
    )


def _monthly_order_balances(star: Star) -> DataFrame:
    """Return each order's `balance` after every month with activity, valid from `moved_in` to `until` (exclusive).

    The windows process one row per order and month, regardless of how many payments an order has. There are nearly as
    many groups as rows, so the data is repartitioned before aggregating, with a partition count based on input size.
    """
    min_bill = F.min(struct(*BILL_FIELDS, isnull("channel_key"), "channel_key")).alias(
        "bill"
    )
    bills = (
        star[ORDERS]
        .where(BILLABLE_CONDITION)
        .groupBy("order_id")
        .agg(min_bill)
        .select("order_id", "bill.*")
    )
    bill_exprs = (
        "shipped_date AS day",
        "net_sales AS billed",
        "date_add(shipped_date, payment_term_days) AS due_date",
    )
    order_window = Window.partitionBy("order_id")
    month_window = order_window.orderBy("month")
    # A zero balance is reported only in the month of the activity and is not carried forward.
    valid_to = when(col("balance") == 0, add_months("month", 1)).otherwise(
        lead("month").over(month_window)
    )
    return (
        union_by_name(
            [
                bills.selectExpr("order_id", "channel_key", *bill_exprs),
                _payment_subtotals(star),
            ]
        )
        .repartition(estimate_task_count(star[ORDERS], star[PAYMENTS]), "order_id")
        .groupBy("order_id", trunc("day", "month").alias("month"))
        .agg(
            or_zero(F.sum("billed")).alias("billed"),
            or_zero(F.sum("amount")).alias("paid"),
            *[F.max(name).alias(name) for name in ("channel_key", "due_date")],
        )
        .withColumn("balance", running_sum(col("billed") - col("paid"), month_window))
        .withColumns({"moved_in": month_key("month"), "until": month_key(valid_to)})
        .withColumns(
            {
                name: F.max(name).over(order_window)
                for name in ("channel_key", "due_date")
            }
        )
    )


def _payment_subtotals(star: Star) -> DataFrame:
    """Pre-aggregate payments by order and month (`day` is the month start), salted to spread out skewed orders."""
    num_partitions = estimate_task_count(star[PAYMENTS])
    salt = pmod(xxhash64(*PAYMENTS.key), lit(num_partitions))
    return (
        star.once(PAYMENTS)
        .dropna(subset=PAYMENT_FIELDS)
        .select(
            "order_id",
            trunc("paid_date", "month").alias("day"),
            salt.alias("lot"),
            "amount",
        )
        .repartition(num_partitions, "order_id", "day", "lot")
        .groupBy("order_id", "day", "lot")
        .agg(F.sum("amount").alias("amount"))
        .drop("lot")
    )


def distributor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distributor's sales, on-time rate and collections per quarter and region.

    Orders are deduplicated by keeping the version that sorts first, and payments are attributed to the order's quarter
    regardless of payment date. Collection days are measured from shipment and weighted by positive payment amounts;
    prepayments count as 0 days.
    """
    star = Star.open(spark, source)
    orders = star.label(
        star.known(star[ORDERS].where("net_sales > 0"), REGIONS),
        "quarter_seq",
        "channel_type",
    )
    version = expr(
        "struct(net_sales, isnull(shipped_date), shipped_date, order_date_key, channel_key, region_key,"
        " isnull(on_time_flag), on_time_flag, quarter_seq)"
    )
    deduped = (
        orders.where("channel_type = 'Distributor'")
        .groupBy("order_id")
        .agg(F.min(version).alias("version"))
    )
    group_cols = ["quarter_seq", "channel_key", "region_key"]
    received_if_shipped = when(isnotnull("shipped_date"), col("received"))
    return (
        deduped.select("order_id", "version.*")
        .join(daily_payments(star.once(PAYMENTS)), "order_id", "left")
        .groupBy("order_id", *group_cols, "net_sales", "on_time_flag")
        .agg(
            or_zero(F.sum("amount")).alias("collected"),
            F.sum(received_if_shipped).alias("timed"),
            F.sum(
                received_if_shipped
                * clip_negative(datediff("paid_date", "shipped_date"))
            ).alias("amount_days"),
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("order_lines"),
            money(F.sum("net_sales")).alias("net_sales"),
            avg(or_zero("on_time_flag")).alias("on_time_order_rate"),
            money(F.sum("collected")).alias("collected_amount"),
            ratio(F.sum("collected"), F.sum("net_sales")).alias("collection_rate"),
            ratio(F.sum("amount_days"), F.sum("timed")).alias("collection_days"),
        )
    )


def daily_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by order and day into a count, the net `amount` and the total `received` before refunds.

    Payments with a null in any of `PAYMENT_FIELDS` are dropped.
    """
    return (
        payments.dropna(subset=PAYMENT_FIELDS)
        .groupBy("order_id", "paid_date")
        .agg(
            count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            F.sum(clip_negative("amount")).alias("received"),
        )
    )


def _aggregate_billings(star: Star) -> DataFrame:
    """Sum the billed amount by channel, billing date and due date."""
    shipped_orders = star[ORDERS].where(
        "shipped_date IS NOT NULL AND net_sales IS NOT NULL AND shipped_qty > 0 AND payment_term_days >= 0"
    )
    return (
        star.known(shipped_orders, CHANNELS)
        .groupBy(
            "channel_key",
            col("shipped_date").alias("billed_on"),
            date_add("shipped_date", "payment_term_days").alias("due_on"),
        )
        .agg(F.sum("net_sales").alias("amount"))
    )
