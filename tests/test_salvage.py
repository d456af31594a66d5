"""Tests for handling resent files and salvaging rejected lines. All files and malformed lines are synthetic."""

import datetime
from decimal import Decimal

import pytest

from starledger import Star, cli
from starledger.model import LEDGER
from starledger.quality.outcome import ChecksFailed
from starledger.sources.csv_load import FILES, load_landed_files
from starledger.sources.salvage import salvage_rejected
from tests.support import keyed, values
from tests.test_landing import write_landing_files

HEADER = ",".join(LEDGER.columns)


def line(
    cashflow_id: str,
    transaction_date: str = "2024-01-18",
    amount: str = "1.00",
    control_source: str = "",
) -> str:
    return (
        f"{cashflow_id},202401,{transaction_date},1,Inflow,,,{amount},,{control_source}"
    )


def test_resent_file_is_skipped_and_overlapping_file_is_fully_loaded(spark, tmp_path):
    lines = [line("A"), line("B"), "short"]
    files = {
        "a.csv": "\n".join([HEADER, *lines]),
        "b.csv.gz": "\r\n".join([HEADER, *reversed(lines)]),
    }
    files |= {
        "c.csv": "\n".join([HEADER, line("A"), line("C"), "short"]),
        "d.csv": HEADER,
        "e.csv": HEADER,
    }
    landing_dir = write_landing_files(tmp_path / "in" / LEDGER.name, files).parent
    star = load_landed_files(
        spark, landing_dir, tmp_path / "out", strict=True, skip_resent=True
    )
    assert values(star[LEDGER], "cashflow_id") == ["A", "A", "B", "C"]
    assert values(
        Star(spark, tmp_path / "out" / "rejected").as_stored(LEDGER.name), "file_name"
    ) == ["a.csv", "c.csv"]
    audit_rows = values(
        star.as_stored(FILES),
        "file_name",
        "status",
        "loaded_lines",
        "rejected_lines",
        "copy_of",
    )
    assert [row[1:] for row in audit_rows] == [
        ("read", 2, 1, None),
        ("resent", 0, 0, f"{LEDGER.name}/a.csv"),
        ("read", 2, 1, None),
        *[("read", 0, 0, None)] * 2,
    ]


def test_file_fails_only_above_rejection_threshold(spark, tmp_path):
    files = {
        "at.csv": [line("A"), "short"],
        "over.csv": [line("B"), "short", "short"],
        "none.csv": [],
    }
    table_dir = write_landing_files(
        tmp_path / "in" / LEDGER.name,
        {name: "\n".join([HEADER, *lines]) for name, lines in files.items()},
    )
    with pytest.raises(
        ChecksFailed,
        match="1 file.* over 50.0% of their records rejected, such as .*over.csv",
    ):
        load_landed_files(
            spark,
            table_dir.parent,
            tmp_path / "out",
            strict=True,
            max_rejected_share=Decimal("0.5"),
        )
    assert values(Star(spark, tmp_path / "out")[LEDGER], "cashflow_id") == ["A", "B"]


def test_rejected_lines_are_salvaged_only_when_they_parse_unambiguously(
    spark, tmp_path
):
    salvageable_lines = [
        line("day", " 17/03/2025"),
        line("same", "04/04/2025"),
        line("word", "N/A", "n/a", "n/a"),
    ]
    rejection_reasons = {
        line("either", "03/04/2025"): "transaction_date is no date",
        line("never", "30/02/2025"): "transaction_date is no date",
        line("grouped", "17/03/2025", '"-1,234.50"'): "amount is no decimal(14,2)",
        line("comma", amount='"12,50"'): "amount is no decimal(14,2)",
        "short": "1 fields",
    }
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            f"{LEDGER.name}.csv": "\n".join(
                [HEADER, line("sound"), *salvageable_lines, *rejection_reasons]
            )
        },
    )
    load_dir, first_output, second_output = (
        str(tmp_path / name) for name in ("loaded", "first", "second")
    )
    load_landed_files(spark, landing_dir, load_dir)

    result_df = salvage_rejected(
        spark, load_dir, first_output, ["dd/MM/yyyy", "MM/dd/yyyy"], ["n/a"]
    )
    assert (
        keyed(result_df, "line_text", "reason")
        == dict.fromkeys(salvageable_lines) | rejection_reasons
    )
    assert keyed(
        Star(spark, first_output)[LEDGER],
        "cashflow_id",
        "transaction_date",
        "amount",
        "control_source",
    ) == {
        "day": (datetime.date(2025, 3, 17), 1, None),
        "same": (datetime.date(2025, 4, 4), 1, None),
        "word": (None, None, "n/a"),
    }

    format_args = ["--date-formats", "dd/MM/yyyy", "--grouped-thousands"]
    assert (
        cli.main(
            [
                "salvage_rejected",
                "--loaded",
                first_output,
                "--output",
                second_output,
                *format_args,
            ]
        )
        == 0
    )
    assert keyed(
        Star(spark, second_output)[LEDGER], "cashflow_id", "transaction_date", "amount"
    ) == {
        "either": (datetime.date(2025, 4, 3), 1),
        "grouped": (datetime.date(2025, 3, 17), Decimal("-1234.50")),
    }
    assert Star(spark, f"{second_output}/rejected").as_stored(LEDGER.name).count() == 3


def test_salvage_requires_load_output_and_refuses_to_overwrite_it(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not the output of a load"):
        salvage_rejected(spark, tmp_path)
    with pytest.raises(ValueError, match="cannot be its output"):
        salvage_rejected(spark, tmp_path, tmp_path)
