import re
from datetime import date

import pytest

from starledger import Star
from starledger.jobs.payments import apply_customer_payments
from starledger.model import ORDERS, PAYMENTS
from starledger.reports.receivables import distributor_scorecard, receivables_ageing
from starledger.sources.tables import store_table
from tests.rows import make_order
from tests.support import (
    get_data_folder,
    create_df,
    read_json_lines,
    keyed,
    get_executed_plan,
    values,
)


def payments(*rows: tuple) -> list[tuple]:
    """Build payment rows from (order_id, paid_date, amount) tuples, duplicating the first row."""
    payment_rows = [(payment_id, *row) for payment_id, row in enumerate(rows)]
    return [payment_rows[0], *payment_rows]


def test_settled_date_is_the_date_from_which_invoice_stays_fully_paid(
    spark, make_star, tmp_path
):
    orders = [
        make_order(order_id)
        for order_id in ("BOUNCED", "EARLY", "PART", "SILENT", "SILENT")
    ]
    orders.append(make_order("PART", net_sales=2000))
    payment_rows = payments(
        ("BOUNCED", "2024-01-18", 1000),
        ("BOUNCED", "2024-01-19", -400),
        ("BOUNCED", "2024-01-27", 400),
        *[("BOUNCED", "2024-02-01", amount) for amount in (-5, 5)],
        ("EARLY", "2024-01-01", 1001),
        ("PART", "2024-01-20", 10),
        ("part", "2024-01-20", 7),
        ("PART", None, 3),
    )
    ledger_df = apply_customer_payments(
        spark,
        make_star(fact_sales_order=orders, customer_payments=payment_rows),
        tmp_path,
        True,
    )
    assert keyed(
        ledger_df,
        "order_id",
        "payment_count",
        "balance",
        "payment_status",
        "settled_date",
        "days_late",
    ) == {
        "BOUNCED": (5, 0, "Paid", date(2024, 1, 27), 10),
        "EARLY": (1, -1, "Overpaid", date(2024, 1, 1), 0),
        "PART": (1, 990, "Part paid", None, None),
        "SILENT": (0, 1000, "Unpaid", None, None),
        "part": (1, -7, "Unapplied", None, None),
    }
    output_star = Star(spark, tmp_path)
    assert values(
        output_star.as_stored("conflicting_bills"), "order_id", "net_sales"
    ) == [("PART", 2000)]
    assert values(output_star.as_stored("incomplete_payments"), "amount", "reason") == [
        (3, "no_paid_date")
    ]
    assert read_json_lines(tmp_path / "money_check.json") == [
        {"received": 2021, "applied": 2011, "unapplied": 7, "set_aside": 3, "gap": 0}
    ]


def test_collection_days_are_weighted_by_positive_payments_and_start_at_shipment(
    spark, make_star
):
    orders = [
        make_order("A", channel_key=3),
        make_order("A", channel_key=3, shipped_date=None),
        make_order("DIRECT"),
    ]
    orders.append(make_order("B", channel_key=3, shipped_date=None, on_time_flag=None))
    payment_rows = payments(
        ("A", "2024-01-01", 300),
        ("A", "2024-02-26", 100),
        ("A", "2024-02-26", -50),
        ("B", "2025-01-01", 150),
    )
    scorecard_df = distributor_scorecard(
        spark, make_star(fact_sales_order=orders, customer_payments=payment_rows)
    )
    assert values(scorecard_df) == [(1, 3, 1, 2, 2000, 0.5, 500, 0.25, 10)]


def test_ageing_buckets_reflect_actual_payments(spark, make_star):
    # By default, each invoice is for 1000, ships on 17 January and is due on the 31st. Each has its own channel.
    order_ids = ["UNPAID", "PART", "REFUNDED", "LATE", "AHEAD"]
    orders = [
        make_order(order_id, channel_key=channel, payment_term_days=14)
        for channel, order_id in enumerate(order_ids[:4])
    ]
    orders += [
        make_order("AHEAD", channel_key=4, shipped_date="2024-02-10"),
        orders[0],
        make_order("PART", net_sales=5000),
    ]
    payment_rows = payments(
        ("PART", "2024-02-29", 300),
        ("REFUNDED", "2024-01-20", 1000),
        ("REFUNDED", "2024-04-02", -250),
        ("LATE", "2024-03-01", 1000),
        ("AHEAD", "2024-01-05", 1100),
        ("nobody", "2023-06-01", 7),
        ("UNPAID", None, 1000),
    )
    ageing_rows = receivables_ageing(
        spark, make_star(fact_sales_order=orders, customer_payments=payment_rows)
    ).collect()
    by_order_month = {
        (dict(enumerate(order_ids)).get(row.channel_key), row.date_key % 100): row
        for row in ageing_rows
    }

    def get_balances(order_id: str | None) -> dict[int, tuple]:
        """Return the credit and the open amount per ageing bucket for each month through May."""
        return {
            month: (row[4], *row[6:11])
            for month in range(1, 6)
            if (row := by_order_month.get((order_id, month)))
        }

    assert get_balances("UNPAID") == {
        1: (0, 1000, 0, 0, 0, 0),
        2: (0, 0, 1000, 0, 0, 0),
        3: (0, 0, 0, 1000, 0, 0),
        4: (0, 0, 0, 0, 1000, 0),
        5: (0, 0, 0, 0, 0, 1000),
    }
    assert [get_balances("PART")[month] for month in (1, 2)] == [
        (0, 1000, 0, 0, 0, 0),
        (0, 0, 700, 0, 0, 0),
    ]
    assert get_balances("REFUNDED") == {
        1: (0,) * 6,
        4: (0, 0, 0, 0, 250, 0),
        5: (0, 0, 0, 0, 0, 250),
    }
    assert get_balances("LATE") == {
        1: (0, 1000, 0, 0, 0, 0),
        2: (0, 0, 1000, 0, 0, 0),
        3: (0,) * 6,
    }
    assert [credit for credit, *_ in get_balances("AHEAD").values()] == [
        1100,
        100,
        100,
        100,
        100,
    ]
    assert (
        set(get_balances(None).values()) == {(7, 0, 0, 0, 0, 0)}
        and by_order_month[None, 1].collected_amount == 0
    )
    assert by_order_month["UNPAID", 1][2:] == (
        1000,
        0,
        0,
        1000,
        1000,
        0,
        0,
        0,
        0,
        1,
        pytest.approx(31),
    )
    assert max(row.date_key for row in ageing_rows) == 202412


def test_ageing_shuffle_partitions_scale_with_input_size(
    spark, make_star, tmp_path, monkeypatch
):
    monkeypatch.setattr("starledger.session.TASK_INPUT_BYTES", 8 * 1024, raising=False)

    def measure_accounts_per_task(count: int) -> float:
        ids_df = spark.range(count, numPartitions=1).selectExpr(
            "id AS payment_id", "md5(string(id)) AS order_id"
        )
        tables = {
            ORDERS: ids_df.crossJoin(
                create_df(spark, ORDERS, [make_order("ANY")]).drop("order_id")
            ),
            PAYMENTS: ids_df.selectExpr(
                "*",
                "DATE '2024-01-20' AS paid_date",
                "CAST(400 AS decimal(14,2)) AS amount",
            ),
        }
        folder = f"{tmp_path}/{count}"
        stored_tables = {
            table.name: store_table(df[[*table.columns]], folder, table.name)
            for table, df in tables.items()
        }
        ageing_df = receivables_ageing(spark, make_star().replace(**stored_tables))
        assert set(values(ageing_df, "open_bills", "open_receivables")) == {
            (count, 600 * count)
        }
        window_partitions = re.search(
            r"Exchange hashpartitioning\(order_id#\d+, (\d+)\)",
            get_executed_plan(ageing_df),
        )[1]
        return count / int(window_partitions)

    assert measure_accounts_per_task(4000) < 1.25 * measure_accounts_per_task(1000)


def test_last_ageing_month_reconciles_with_ledger_as_of_month_end(spark):
    star = Star(spark, get_data_folder("sf0.001"))
    month_end_star = star.replace(
        fact_sales_order=star[ORDERS].where("shipped_date <= '2025-10-31'"),
        customer_payments=star[PAYMENTS].where("paid_date <= '2025-10-31'"),
    )
    balances = values(apply_customer_payments(spark, month_end_star), "balance")
    open_balances = [balance for balance in balances if balance > 0]
    last_month = receivables_ageing(spark, star).where("date_key = 202510").groupBy()
    assert values(
        last_month.sum("open_bills", "open_receivables", "credit_amount")
    ) == [(len(open_balances), sum(open_balances), sum(open_balances) - sum(balances))]
