"""Tests for incremental updates: crashes, retries and late-arriving data must never drop or duplicate a row."""

import json

import pytest

from starledger import Star
from starledger.jobs import sales_updates
from starledger.jobs.sales_updates import (
    sales_fact_upsert,
    sales_mart_incremental_refresh,
    update_sales_mart,
)
from starledger.model import INTAKE, ORDERS
from starledger.sources import filesystem
from starledger.sources.partitioned import PartitionedTable
from tests.rows import make_order_message, make_order
from tests.support import create_df, values


class SimulatedCrash(Exception):
    pass


def crash_before_publishing(monkeypatch, commit_name: str, job) -> None:
    """Run a job and simulate a crash after the matching commit's data is written but before it is published."""
    original_publish = filesystem.publish_text

    def publish_or_crash(spark, folder, name, text):
        if any(
            commit_name in latest_commit
            for latest_commit in json.loads(text)["applied"][-1:]
        ):
            raise SimulatedCrash
        original_publish(spark, folder, name, text)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(filesystem, "publish_text", publish_or_crash)
        job()


def test_upsert_recovers_from_crash_and_is_idempotent(
    spark, make_star, tmp_path, monkeypatch
):
    star = make_star(
        fact_sales_order=[
            make_order("MOVED", 202401),
            make_order("MOVED", None),
            *[make_order("KEPT", 202406)] * 2,
            make_order("REFUSED", 202406),
        ],
        order_intake=[
            make_order_message("MOVED", day="2024-03-01", net_sales=5),
            make_order_message("NEW", day="2024-03-02", unit_cost=None),
            make_order_message("REFUSED"),
            make_order_message("REFUSED", 2, net_sales=0),
        ],
    )
    crash_before_publishing(
        monkeypatch, "merge", lambda: sales_fact_upsert(spark, star, tmp_path)
    )
    table_before = PartitionedTable(spark, f"{tmp_path}/{ORDERS.name}")
    assert table_before.read().count() == 5

    for _ in range(2):
        merged_df = sales_fact_upsert(spark, star, tmp_path)
        assert values(
            merged_df, "order_id", "order_date_key", "gross_profit", "change_type"
        ) == [
            *[("KEPT", 202406, 400, "unchanged")] * 2,
            ("MOVED", 202403, -595, "updated"),
            ("NEW", 202403, None, "inserted"),
            ("REFUSED", 202406, 400, "unchanged"),
        ]
    locations_after = PartitionedTable(spark, table_before.folder).locations
    assert (
        set(locations_after) == {"202403", "202406"}
        and locations_after["202406"] == table_before.locations["202406"]
    )
    assert values(Star(spark, tmp_path).as_stored("refused_orders"), "order_id") == [
        "REFUSED"
    ]


def test_upsert_too_large_to_broadcast_shuffles_existing_rows_once(
    spark, make_star, tmp_path, as_on_a_cluster
):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    # Synthetic 1 KB statuses compress poorly, so full rows dominate the shuffle size. Two ids have 1,000 rows each.
    status_expr = "array_join(transform(sequence(1, 16), part -> sha2(concat(id, ':', part), 256)), '') AS order_status"
    skewed_df = spark.range(6000).selectExpr(
        "string(if(id < 2000, id % 2, id)) AS order_id", status_expr
    )
    orders_df = skewed_df.crossJoin(
        create_df(spark, ORDERS, [make_order("ANY", 202401)]).drop(*skewed_df.columns)
    )
    star = make_star(
        order_intake=[
            make_order_message("0", day="2024-03-01"),
            make_order_message("2000"),
            make_order_message("NEW"),
        ]
    )
    star = star.replace(fact_sales_order=orders_df.select(*ORDERS.columns))

    bytes_before = get_shuffle_write_bytes()
    merged_df = sales_fact_upsert(spark, star, tmp_path)
    # Expect one shuffle for the initial load and one for the merge.
    assert round((get_shuffle_write_bytes() - bytes_before) / (6000 * 1024)) == 2
    assert values(merged_df.groupBy("order_date_key", "change_type").count()) == [
        (202401, "inserted", 1),
        (202401, "unchanged", 4999),
        (202401, "updated", 1),
        (202403, "updated", 1),
    ]


def test_batches_rewrite_only_affected_month_partitions(spark, tmp_path, monkeypatch):
    def apply_batch(batch_name, *messages):
        update_sales_mart(create_df(spark, INTAKE, messages), str(tmp_path), batch_name)
        return PartitionedTable(spark, str(tmp_path))

    initial_mart = apply_batch(
        "first",
        make_order_message("MOVED"),
        make_order_message("KEPT", 3, day="2024-02-01"),
        make_order_message("VOID", day="2024-04-01"),
    )
    second_batch = [
        *[
            make_order_message(
                "MOVED", 2, day="2024-03-01", product_key=2, shipped_qty=4
            )
        ]
        * 2,
        make_order_message("KEPT", 2, day="2024-05-01"),
        make_order_message("VOID", 2, day="2024-04-01", product_key=None),
    ]
    crash_before_publishing(
        monkeypatch, "second", lambda: apply_batch("second", *second_batch)
    )
    for batch_name in ("second", "second", "second, sent again"):
        mart = apply_batch(batch_name, *second_batch)
        assert values(mart.read()) == [
            (202402, 1, 1, 10, 0, 1000, 600),
            (202403, 2, 1, 10, 4, 1000, 600),
        ]
    assert mart.applied == ["first", "second", "second, sent again"]
    assert (
        set(mart.locations) == {"202402", "202403"}
        and mart.locations["202402"] == initial_mart.locations["202402"]
    )


def test_refresh_resumes_after_last_committed_batch(
    spark, make_star, tmp_path, monkeypatch
):
    intake_rows = [
        make_order_message("A"),
        make_order_message("B", day="2024-02-01"),
        make_order_message("A", 2, day="2024-03-01"),
    ]

    def refresh(messages):
        return sales_mart_incremental_refresh(
            spark, make_star(order_intake=messages), tmp_path, deliveries=2
        )

    crash_before_publishing(monkeypatch, "2024-02-01", lambda: refresh(intake_rows[:2]))
    assert values(PartitionedTable(spark, str(tmp_path)).read(), "month_key") == [
        202401
    ]
    assert values(refresh(intake_rows), "month_key", "order_lines") == [
        (202402, 1),
        (202403, 1),
    ]
    assert values(Star(spark, tmp_path / "revisions").as_stored("2"), "order_id") == [
        "B"
    ]


def test_refresh_processes_late_messages_at_or_before_watermark(
    spark, make_star, tmp_path
):
    first_batch = [make_order_message("A"), make_order_message("B", day="2024-02-01")]
    at_watermark = make_order_message("C", day="2024-02-01")
    before_watermark = make_order_message("D", day="2024-01-02")
    late_revision = make_order_message(
        "A", 2, day="2024-03-01", received_at="2024-01-15 00:00:00"
    )
    sales_mart_incremental_refresh(
        spark, make_star(order_intake=first_batch), tmp_path, deliveries=1
    )
    for _ in range(2):
        star = make_star(
            order_intake=[*first_batch, at_watermark, before_watermark, late_revision]
        )
        mart_df = sales_mart_incremental_refresh(spark, star, tmp_path, deliveries=1)
        assert values(mart_df, "month_key", "order_lines") == [
            (202401, 1),
            (202402, 2),
            (202403, 1),
        ]
        assert len(PartitionedTable(spark, str(tmp_path)).applied) == 2


def test_small_batch_reads_revisions_only_from_matching_buckets(
    spark, tmp_path, monkeypatch
):
    history = [
        make_order_message(f"SO{order_number:08d}")
        for order_number in range(0, 200_000, 5000)
    ]
    update_sales_mart(create_df(spark, INTAKE, history), str(tmp_path), "history")
    captured_dfs = []
    original_stored_revisions = sales_updates.stored_revisions

    def spy_on_stored_revisions(*args):
        captured_dfs.append(original_stored_revisions(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(sales_updates, "stored_revisions", spy_on_stored_revisions)
    update_sales_mart(
        create_df(spark, INTAKE, [make_order_message("SO00005000", 2, net_sales=1)]),
        str(tmp_path),
        "small",
    )
    assert 2 <= sum(df.count() for df in captured_dfs) <= 6
    assert values(
        PartitionedTable(spark, str(tmp_path)).read(), "order_lines", "net_sales"
    ) == [(40, 39_001)]


def test_revisions_persist_across_unrelated_batches(spark, tmp_path):
    for batch_id, message in enumerate(
        [
            make_order_message("A"),
            make_order_message("B"),
            make_order_message("A", 2, net_sales=1),
        ]
    ):
        update_sales_mart(
            create_df(spark, INTAKE, [message]), str(tmp_path), str(batch_id)
        )
    assert values(
        PartitionedTable(spark, str(tmp_path)).read(), "order_lines", "net_sales"
    ) == [(2, 1001)]


def test_replace_drops_and_overwrites_partitions_atomically_and_rejects_concurrent_writer(
    spark, tmp_path
):
    df = create_df(spark, "k int, month int", [(1, 1), (2, 2), (3, None), (9, 9)])
    writer, concurrent_writer = (
        PartitionedTable.open_or_create(str(tmp_path), df, "month") for _ in range(2)
    )
    writer.replace([], df, "a/b: 1%")
    writer.replace(
        ["1", "none"], create_df(spark, "k int, month int", [(4, 2)]), "next"
    )
    with pytest.raises(FileExistsError):
        concurrent_writer.replace([], df, "theirs")
    table = PartitionedTable(spark, str(tmp_path))
    assert values(table.read()) == [(4, 2), (9, 9)] and table.applied == [
        "a/b: 1%",
        "next",
    ]
