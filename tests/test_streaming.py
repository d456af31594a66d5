"""Streaming tests: run each query on initial input, check it, then restart it with duplicate and late rows."""

import datetime
import re
from pathlib import Path

import pytest

from starledger import Star
from starledger.model import INTAKE, INVENTORY, LEDGER
from starledger.streaming.follow import follow
from starledger.streaming.orders import track_channel_sales
from starledger.streaming.runner import (
    read_table_stream,
    read_current_table,
    deduplicate_stream,
    start,
    await_all_terminations,
)
from starledger.streaming.sinks import build_append_writer
from tests.rows import entry, make_order_message, make_inventory_snapshot
from tests.support import create_df, keyed, values


@pytest.fixture
def deliver(spark, make_star, tmp_path):
    """Return a function that writes rows to a landing file and runs the stream until all input is processed."""

    def run(stream, table, rows):
        create_df(spark, table, rows).coalesce(1).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        return follow(
            spark, make_star(), stream, f"{tmp_path}/landing", f"{tmp_path}/output"
        )

    return run


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it, so that the batch is replayed on restart."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in list(commits_dir.iterdir()):
        if file.name.strip(".").partition(".")[0] == str(last_batch_id):
            file.unlink()


def test_deduplicates_keys_across_batches_with_same_timestamp(spark, tmp_path):
    def ingest_ids(*ids):
        create_df(spark, LEDGER, map(entry, ids)).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        deduplicated_df = deduplicate_stream(
            read_table_stream(spark, f"{tmp_path}/landing", LEDGER), LEDGER.key
        )
        await_all_terminations(
            start(
                build_append_writer(deduplicated_df, f"{tmp_path}/output"),
                f"{tmp_path}/output",
                None,
            )
        )
        return values(spark.read.parquet(f"{tmp_path}/output"), "cashflow_id", "batch")

    ingest_ids(*["A", None] * 50)
    ingest_ids("A", "B", None)
    offsets_dir = tmp_path / "output" / "_checkpoint" / "offsets"
    timestamp_re = re.compile(r'"batchTimestampMs":\d+')
    first_log, second_log = ((offsets_dir / batch_id).read_text() for batch_id in "01")
    (offsets_dir / "1").write_text(
        timestamp_re.sub(timestamp_re.search(first_log)[0], second_log)
    )
    (offsets_dir / ".1.crc").unlink()
    delete_last_commit(tmp_path / "output")
    assert ingest_ids("B", "C") == [("A", 0), ("B", 1), ("C", 2), (None, 0)]


def test_order_state(deliver, tmp_path):
    note = "line one\n" + "长" * 5000
    first_batch = [
        make_order_message("A", 2, order_note="old"),
        make_order_message("B", 3, order_note=note),
    ]
    assert keyed(
        deliver("order_state", INTAKE, first_batch), "order_id", "revision"
    ) == {"A": 2, "B": 3}
    delete_last_commit(tmp_path / "output")
    state_df = deliver(
        "order_state",
        INTAKE,
        [
            *first_batch,
            make_order_message("A", 3, day="2024-05-01"),
            make_order_message("B", 1),
        ],
    )
    assert keyed(
        state_df,
        "order_id",
        "revision",
        "order_note",
        "revisions_seen",
        "first_received_at",
    ) == {
        "A": (3, None, 2, datetime.datetime(2024, 1, 10, 2)),
        "B": (3, note, 2, datetime.datetime(2024, 1, 10, 1)),
    }


def test_order_state_supports_unbounded_revisions(deliver):
    def ingest_revisions(revisions):
        messages = [
            {**make_order_message("A"), "revision": revision} for revision in revisions
        ]
        return values(
            deliver("order_state", INTAKE, messages), "revision", "revisions_seen"
        )

    assert ingest_revisions([*range(12_000), None, 7]) == [(11_999, 12_000)]
    assert ingest_revisions(range(-100, 100)) == [(11_999, 12_100)]


def test_channel_sales(deliver, tmp_path):
    columns = (
        "month_key",
        "channel_name",
        "order_lines",
        "fill_rate",
        "on_time_order_rate",
    )
    first_batch = [make_order_message("A"), make_order_message("B", channel_key=None)]
    assert values(deliver("channel_sales", INTAKE, first_batch), *columns) == [
        (202401, "Unmapped", 1, 0, 0),
        (202401, "Web", 1, 0, 0),
    ]
    delete_last_commit(tmp_path / "output")
    channel_update = make_order_message(
        "A", 2, channel_key=99, shipped_qty=10, shipped_date="2024-01-18"
    )
    assert values(
        deliver("channel_sales", INTAKE, [channel_update, *first_batch]), *columns
    ) == [(202401, "Unmapped", 2, 0.5, 0.5)]


def test_channel_sales_applies_many_revisions_with_few_state_updates(
    spark, make_star, tmp_path
):
    def ingest_messages(messages):
        create_df(spark, INTAKE, messages).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        stream_df = read_table_stream(spark, f"{tmp_path}/landing", INTAKE)
        await_all_terminations(
            query := track_channel_sales(stream_df, make_star(), f"{tmp_path}/output")
        )
        assert (
            0
            < query.recentProgress[0]["stateOperators"][0]["numRowsUpdated"]
            < len(order_ids) / 2
        )
        return values(
            read_current_table(spark, f"{tmp_path}/output"),
            "month_key",
            "order_lines",
            "net_sales",
        )

    order_ids = [None, *map(str, range(1, 9000))]
    redated_ids = order_ids[0::3]
    voided_ids = order_ids[1::3]
    unchanged_ids = order_ids[2::3]
    first_batch = [
        make_order_message("REVIVED", net_sales=0),
        *[make_order_message(order_id, 2) for order_id in order_ids],
    ]
    assert ingest_messages(first_batch) == [(202401, 9000, 9_000_000)]
    second_batch = [
        make_order_message("REVIVED", 2, day="2024-04-01", net_sales=5),
        *[
            make_order_message(order_id, 3, day="2024-02-01", net_sales=7)
            for order_id in redated_ids
        ],
        *[make_order_message(order_id, 3, net_sales=0) for order_id in voided_ids],
        *[
            make_order_message(order_id, 1, day="2024-03-01")
            for order_id in unchanged_ids
        ],
    ]
    assert ingest_messages([*second_batch, *first_batch]) == [
        (202401, 3000, 3_000_000),
        (202402, 3000, 21_000),
        (202404, 1, 5),
    ]


def test_intake_windows(deliver):
    first_batch = [
        make_order_message("A", received_at="2024-01-17 23:59:59"),
        make_order_message("A", 2, ordered_qty=99),
    ]
    assert deliver("intake_windows", INTAKE, first_batch).count() == 7
    late_message = make_order_message(
        "B", day="2024-01-04", received_at="2024-06-01 00:00:00", ordered_qty=None
    )
    windows = keyed(
        deliver("intake_windows", INTAKE, [late_message, *first_batch]),
        "window_start",
        "new_orders",
        "ordered_qty",
        "late_orders",
    )
    assert len(windows) == 13
    assert [windows[datetime.date(2024, 1, day)] for day in (3, 4, 5)] == [
        (1, 0, 1),
        (2, 10, 1),
        (1, 10, 0),
    ]


def test_cash_position(deliver, tmp_path):
    columns = ("date_key", "entry_count", "closing_cash", "cash_risk_band")
    first_batch = [entry("CF1", 202402, 350_000), entry("OUTSIDE", 202501)]
    assert values(deliver("cash_position", LEDGER, first_batch), *columns)[-1] == (
        202412,
        0,
        350_000,
        "Stable",
    )
    delete_last_commit(tmp_path / "output")
    position_rows = values(
        deliver(
            "cash_position", LEDGER, [entry("LATE", 202401, -60_000), *first_batch]
        ),
        *columns,
    )
    assert position_rows[:3] == [
        (202401, 1, -60_000, "Critical"),
        (202402, 1, 290_000, "Watch"),
        (202403, 0, 290_000, "Watch"),
    ]


def test_stock_alerts(deliver):
    columns = ("product_key", "month_key", "alert_type", "alert_months")
    first_batch = [
        make_inventory_snapshot(202311, stockout_qty=1),
        make_inventory_snapshot(202401, days_of_supply="7.9"),
        make_inventory_snapshot(202401, 2, stockout_qty=5),
    ]
    assert values(deliver("stock_alerts", INVENTORY, first_batch), *columns) == [
        (1, 202401, "Low", 1),
        (2, 202401, "Stockout", 1),
    ]
    second_batch = [
        make_inventory_snapshot(202312, stockout_qty=1),
        make_inventory_snapshot(202402, 2),
        make_inventory_snapshot(202402, 3, days_of_supply=None),
        *first_batch,
    ]
    assert values(deliver("stock_alerts", INVENTORY, second_batch), *columns) == [
        (1, 202401, "Low", 3)
    ]


@pytest.mark.parametrize(
    "stream, table, first, second",
    [
        ("cash_position", LEDGER, entry("A", 202401, 5), entry("B", 202402, 7)),
        ("intake_windows", INTAKE, make_order_message("A"), make_order_message("B")),
        (
            "channel_sales",
            INTAKE,
            make_order_message("A"),
            make_order_message("A", 2, net_sales=0),
        ),
        (
            "stock_alerts",
            INVENTORY,
            make_inventory_snapshot(202401, stockout_qty=1),
            make_inventory_snapshot(202402),
        ),
    ],
)
def test_current_batch_is_determined_only_by_checkpoint(
    spark, deliver, tmp_path, stream, table, first, second
):
    output_dir = tmp_path / "output"
    before, after = (values(deliver(stream, table, [row])) for row in (first, second))
    delete_last_commit(output_dir)
    assert values(read_current_table(spark, str(output_dir))) == before != after

    # Simulate a corrupt file left by a retry that crashed mid-write.
    (output_dir / "batches/1/1").mkdir()
    (output_dir / "batches/1/1/part-0.parquet").write_text("cut short")
    assert values(deliver(stream, table, [first, second])) == after
    assert {path.name for path in output_dir.iterdir()} == {"_checkpoint", "batches"}


def test_upserts_are_visible_only_after_batch_commit(spark, deliver, tmp_path):
    before, after = (
        values(deliver("order_state", INTAKE, [make_order_message("A", revision)]))
        for revision in (1, 2)
    )
    delete_last_commit(tmp_path / "output")
    assert values(read_current_table(spark, f"{tmp_path}/output")) == before != after


def test_retention_keeps_latest_batches_and_batches_from_other_runs(
    spark, make_star, deliver, tmp_path
):
    deliver("cash_position", LEDGER, [entry("FIRST")])
    create_df(spark, LEDGER, map(entry, "ABC")).write.parquet(
        f"{tmp_path}/landing", mode="append"
    )
    folders = f"{tmp_path}/landing", f"{tmp_path}/output"
    position_df = follow(
        spark, make_star(), "cash_position", *folders, files_per_batch=1, kept_batches=2
    )
    assert max(values(position_df, "closing_cash")) == 4000
    assert {
        path.parts[-3] for path in tmp_path.glob("output/batches/*/*/*.parquet")
    } == {"0", "2", "3"}


def test_ledger_files(spark, make_star, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(file_name, *lines):
        (landing_dir / file_name).write_text(
            "\n".join([",".join(LEDGER.columns), *lines]), encoding="utf-8"
        )
        return values(
            follow(
                spark,
                make_star(),
                "ledger_files",
                str(landing_dir),
                f"{tmp_path}/output",
            ),
            "cashflow_id",
            "amount",
        )

    # Lines with a missing ID or too few fields are deliberately malformed and should be rejected.
    assert ingest_file(
        "a.csv", "CF1,,,,,,薪酬,5,,", ",,,,,,,5,,", "", " \t", "\ufffex"
    ) == [("CF1", 5)]
    delete_last_commit(tmp_path / "output" / "fact_cashflow.parquet")
    assert ingest_file(
        "b.csv", 'CF1,,,,,,"薪酬", 5.00,,\r', "CF1,,,,,,薪酬,6,,", "CF2,5"
    ) == [("CF1", 5), ("CF1", 6)]
    assert values(
        Star(spark, tmp_path / "output" / "rejected").as_stored(LEDGER.name)
    ) == [
        ("a.csv", " \t", "1 fields", 0),
        ("a.csv", ",,,,,,,5,,", "no cashflow_id", 0),
        ("a.csv", "\ufffex", "1 fields", 0),
        ("b.csv", "CF2,5", "2 fields", 1),
    ]
