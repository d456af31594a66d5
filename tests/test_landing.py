"""Test that every file in a landing folder is loaded or reported. All files and malformed lines are synthetic."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pytest

from starledger import Star
from starledger.model import LEDGER
from starledger.quality.outcome import ChecksFailed
from starledger.sources import filesystem, landing, listing
from starledger.sources.audit import audit_landing
from starledger.sources.csv_load import (
    FILES,
    import_csv_folder,
    load_landed_files,
    read_numbered_lines,
)
from starledger.sources.landing import (
    CODECS,
    HEADER_ERRORS,
    NO_HEADER,
    OTHER_ORDER,
    LandingSnapshot,
    describe_file_errors,
    aggregate_file_stats,
)
from starledger.streaming.cash import load_ledger_files
from starledger.streaming.files import HIDDEN_FILES, audit_stream
from starledger.streaming.runner import await_all_terminations
from tests.support import session_settings, values
from tests.test_streaming import delete_last_commit


def build_ledger_csv(*ids: str) -> str:
    """Return ledger CSV text with a header, one record per ID, an empty line and a malformed line."""
    return "\n".join(
        [
            ",".join(LEDGER.columns),
            *(f"{cashflow_id},,,,,,,,," for cashflow_id in ids),
            "",
            "short",
        ]
    )


def write_landing_files(folder: Path, files: dict[str, str]) -> Path:
    """Write the files to the folder, inferring compression from each file extension."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        with pa.output_stream(str(folder / name)) as file:
            file.write(text.encode())
    return folder


def test_load_landed_files_reads_or_reports_every_file(spark, tmp_path):
    file_names = [
        "a.csv",
        "_b.csv",
        ".c 100%+表.CSV",
        "_d=1.csv",
        "2024/_e.csv",
        "2024/a.csv",
    ]
    files = {
        name: build_ledger_csv(name)
        for name in [*file_names, "_temporary/f.csv", "g.csv._COPYING_"]
    }
    landing_dir = write_landing_files(
        tmp_path / "in box" / LEDGER.name,
        {**files, "_SUCCESS": "", "_h.csv": "", "i.csv": ""},
    ).parent
    write_landing_files(
        landing_dir,
        {f"{LEDGER.name}.csv": build_ledger_csv("single"), "_dim_date.csv": "x"},
    )
    with pytest.raises(
        ChecksFailed,
        match="in a hidden folder, such as .*f.csv; .* no table, such as _dim_date.csv",
    ):
        load_landed_files(spark, landing_dir, tmp_path / "out", strict=True)

    output_star = Star(spark, tmp_path / "out")
    assert values(output_star[LEDGER], "cashflow_id") == sorted([*file_names, "single"])
    rejected_df = Star(spark, tmp_path / "out" / "rejected").as_stored(LEDGER.name)
    assert values(rejected_df, "file_name") == sorted(
        [*file_names, f"{LEDGER.name}.csv"]
    )
    audit_by_file = {
        name.removeprefix(f"{LEDGER.name}/"): rest
        for name, _, *rest in output_star.as_stored(FILES).collect()
    }
    assert audit_by_file == {
        **dict.fromkeys([*file_names, f"{LEDGER.name}.csv"], ["read", None, 1, 1, 2]),
        **dict.fromkeys(["_h.csv", "i.csv"], ["empty", None, 0, 0, 0]),
        **dict.fromkeys(
            ["_SUCCESS", "g.csv._COPYING_"],
            ["skipped", "hidden, and not named .csv", 0, 0, 0],
        ),
        "_temporary/f.csv": ["skipped", "in a hidden folder", 0, 0, 0],
        "_dim_date.csv": ["skipped", "named for no table", 0, 0, 0],
    }


def test_import_csv_folder_includes_hidden_files(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            "a.csv": "x\n1\n",
            "_b.csv": "y\n\n2\n3,4\n",
            "sub/a.csv": "z\n5",
            "c.csv": "\n6",
        },
    )
    cells_df = import_csv_folder(spark, landing_dir, tmp_path / "out", strict=True)
    assert values(cells_df, "file_name", "line_no", "column_name", "number_value") == [
        ("_b.csv", 3, "y", 2),
        ("a.csv", 2, "x", 1),
        ("sub/a.csv", 2, "z", 5),
    ]
    output_star = Star(spark, tmp_path / "out")
    assert values(output_star.as_stored("rejected_lines")) == [
        ("_b.csv", 4, "3,4"),
        ("c.csv", 2, "6"),
    ]
    assert values(output_star.as_stored(FILES))[0] == (
        "_b.csv",
        9,
        "read",
        None,
        1,
        1,
        2,
    )
    with pytest.raises(ValueError, match="lies within"):
        import_csv_folder(spark, landing_dir, landing_dir / "out")


@pytest.mark.parametrize("block_bytes", [7, 1 << 20])
def test_hidden_and_visible_files_yield_same_lines_for_any_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    lines = [
        "h,é\r",
        "",
        "\r",
        "漢" * 20,
        *("x" * length for length in range(12)),
        "a\rb",
        "no line feed",
    ]
    write_landing_files(
        tmp_path, dict.fromkeys(["a.csv", "_a.csv"], "\N{BOM}" + "\n".join(lines))
    )
    monkeypatch.setattr(landing, "BLOCK_BYTES", block_bytes)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        actual = values(read_numbered_lines(spark, str(tmp_path)))
    assert actual == [
        (name, *line)
        for name in ("_a.csv", "a.csv")
        for line in enumerate(lines, start=1)
    ]


def test_deleted_or_inaccessible_files_are_reported_as_errors(
    spark, tmp_path, monkeypatch
):
    def get_file_errors(snapshot: LandingSnapshot) -> list[str]:
        return describe_file_errors(
            snapshot.account(
                aggregate_file_stats(
                    snapshot.lines().selectExpr("*", "'loaded' AS fate")
                )
            )
        )

    initial_snapshot = LandingSnapshot(
        spark,
        write_landing_files(tmp_path, {"a.csv": "x", "_b.csv": "x", "_c.csv": "x"}),
    )
    (tmp_path / "_b.csv").unlink()
    assert get_file_errors(initial_snapshot) == ["1 file(s) unread, such as _b.csv"]
    monkeypatch.setattr(filesystem, "opens_in_tasks", lambda *_: False)
    assert get_file_errors(LandingSnapshot(spark, tmp_path)) == [
        "1 file(s) hidden, in a store that only Spark can read, such as _c.csv"
    ]


def test_list_files_returns_all_files_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "LISTED_AT_ONCE", 2)
    write_landing_files(
        tmp_path, {f"{size}/_{size};.csv": "x" * size for size in range(4)}
    )
    actual = values(listing.list_files(spark, str(tmp_path)), "file_name", "byte_size")
    assert actual == [(f"{size}/_{size};.csv", size) for size in range(4)]


def test_stream_loads_hidden_files_exactly_once_across_restarts_and_while_running(
    spark, tmp_path
):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {"a.csv": build_ledger_csv("A"), "_b.csv": build_ledger_csv("B")},
    )
    output_dir = tmp_path / "out"
    await_all_terminations(*load_ledger_files(spark, str(landing_dir), str(output_dir)))
    delete_last_commit(output_dir / f"{LEDGER.name}.parquet")

    *load_queries, watcher_query = load_ledger_files(
        spark, str(landing_dir), str(output_dir), every="1 second"
    )
    try:
        write_landing_files(landing_dir, {"_old/d.csv": build_ledger_csv("D")})
        (
            write_landing_files(tmp_path, {"c.csv": build_ledger_csv("C")}) / "c.csv"
        ).rename(landing_dir / ".c.csv")
        deadline = time.monotonic() + 120
        while (
            Star(spark, output_dir).as_stored(HIDDEN_FILES).count() < 3
            and time.monotonic() < deadline
        ):
            watcher_query.awaitTermination(1)
        for load_query in load_queries * 2:
            load_query.processAllAvailable()
    finally:
        for query in (*load_queries, watcher_query):
            query.stop()
    assert values(Star(spark, output_dir)[LEDGER], "cashflow_id") == ["A", "B", "C"]
    assert values(
        Star(spark, output_dir / "rejected").as_stored(LEDGER.name), "file_name"
    ) == [".c.csv", "_b.csv", "a.csv"]
    assert values(
        Star(spark, output_dir).as_stored(HIDDEN_FILES), "file_name", "reason"
    ) == [
        (".c.csv", None),
        ("_b.csv", None),
        ("_old/d.csv", "in a hidden folder"),
    ]


def test_reads_hidden_and_visible_compressed_files(spark, tmp_path, monkeypatch):
    lines = ["h,é\r", "", *(f"{number},漢" for number in range(300))]
    file_names = [
        f"{prefix}a.csv{extension}" for prefix in ("_", "") for extension in CODECS
    ]
    write_landing_files(
        tmp_path, dict.fromkeys(file_names, "\N{BOM}" + "\n".join(lines))
    )
    monkeypatch.setattr(landing, "BLOCK_BYTES", 7)
    actual = values(read_numbered_lines(spark, str(tmp_path)))
    assert actual == [
        (name, *line)
        for name in sorted(file_names)
        for line in enumerate(lines, start=1)
    ]


def test_header_check_fails_on_missing_or_reordered_header_but_allows_renamed_columns(
    spark, tmp_path
):
    headers = {
        "bare.csv": "FIRST,,,,,,,5,,",
        "_swapped.csv": ",".join(
            f'"{name.upper()}"' for name in reversed(LEDGER.columns)
        )
        + "\r",
        "renamed.csv": ",".join("abcdefghij"),
    }
    table_dir = write_landing_files(
        tmp_path / "in" / LEDGER.name,
        {name: f"{header}\n{name},,,,,,,,," for name, header in headers.items()},
    )
    write_landing_files(
        table_dir.parent, {f"{LEDGER.name}.csv.gz": build_ledger_csv("packed")}
    )
    with pytest.raises(
        ChecksFailed,
        match="2 failed: .*another order, such as .*_swapped.csv; .*lost, such as .*bare",
    ):
        load_landed_files(spark, table_dir.parent, tmp_path / "out", strict=True)
    output_star = Star(spark, tmp_path / "out")
    assert values(output_star[LEDGER], "cashflow_id") == sorted([*headers, "packed"])
    assert values(output_star.as_stored(FILES), "file_name", "status", "reason") == [
        (f"{LEDGER.name}.csv.gz", "read", None),
        (f"{LEDGER.name}/_swapped.csv", "misread", HEADER_ERRORS[OTHER_ORDER]),
        (f"{LEDGER.name}/bare.csv", "misread", HEADER_ERRORS[NO_HEADER]),
        (f"{LEDGER.name}/renamed.csv", "read", None),
    ]


def test_audit_landing_detects_duplicate_files(spark, tmp_path, as_on_a_cluster):
    files = {
        "a.csv": build_ledger_csv("A", "B"),
        "b.csv.gz": build_ledger_csv("B", "A"),
        "later/_c.csv": build_ledger_csv("A", "B").replace("\n", "\r\n"),
        "more.csv": build_ledger_csv("A", "B", "B"),
        "other.csv": build_ledger_csv("A", "C"),
        **dict.fromkeys(["x.csv", "y.csv"], ",".join(LEDGER.columns)),
    }
    write_landing_files(
        write_landing_files(tmp_path / LEDGER.name, files).parent, {"notes.txt": "x"}
    )
    with pytest.raises(
        ChecksFailed, match=r"1 failed: 2 file\(s\) sent again .* such as .*b.csv.gz"
    ) as exc_info:
        audit_landing(spark, tmp_path, strict=True)
    original_file = f"{LEDGER.name}/a.csv"
    audit_rows = values(
        exc_info.value.result,
        "file_name",
        "status",
        "loaded_lines",
        "rejected_lines",
        "copy_of",
    )
    assert {
        name.removeprefix(f"{LEDGER.name}/"): rest for name, *rest in audit_rows
    } == {
        **dict.fromkeys(["a.csv", "other.csv"], ["read", 2, 1, None]),
        **dict.fromkeys(["b.csv.gz", "later/_c.csv"], ["read", 2, 1, original_file]),
        **dict.fromkeys(["x.csv", "y.csv"], ["read", 0, 0, None]),
        "more.csv": ["read", 3, 1, None],
        "notes.txt": ["skipped", 0, 0, None],
    }


def test_audit_stream_reports_pending_modified_and_deleted_files(spark, tmp_path):
    file_names = ["a.csv", "_b.csv.gz", "grown.csv", "_grown.csv", "gone.csv"]
    landing_dir = write_landing_files(
        tmp_path / "in", {name: build_ledger_csv(name) for name in file_names}
    )
    output_dir = tmp_path / "out"
    assert values(audit_stream(spark, landing_dir, output_dir), "status") == [
        "unread"
    ] * len(file_names)
    await_all_terminations(*load_ledger_files(spark, str(landing_dir), str(output_dir)))
    delete_last_commit(output_dir / "rejected" / f"{LEDGER.name}.parquet")
    await_all_terminations(*load_ledger_files(spark, str(landing_dir), str(output_dir)))
    audit_df = audit_stream(spark, landing_dir, output_dir, strict=True).drop(
        "byte_size"
    )
    assert values(audit_df) == [
        (name, "read", None, 1, 1, 2) for name in sorted(file_names)
    ]

    write_landing_files(
        landing_dir,
        {
            name: build_ledger_csv(name, "MORE")
            for name in ("grown.csv", "_grown.csv", "new.csv")
        },
    )
    (landing_dir / "gone.csv").unlink()
    with pytest.raises(
        ChecksFailed,
        match=r"2 file\(s\) changed, such as _grown.csv; 1 file\(s\) unread",
    ) as exc_info:
        audit_stream(spark, landing_dir, output_dir, strict=True)
    assert ("gone.csv", None, "read", None, 1, 1, 2) in values(exc_info.value.result)


def test_stream_loads_new_file_with_old_modification_time(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in", {"today.csv": build_ledger_csv("NEW")}
    )
    output_dir = tmp_path / "out"
    await_all_terminations(*load_ledger_files(spark, str(landing_dir), str(output_dir)))
    os.utime(
        write_landing_files(landing_dir, {"restored.csv": build_ledger_csv("OLD")})
        / "restored.csv",
        (1, 1),
    )
    await_all_terminations(*load_ledger_files(spark, str(landing_dir), str(output_dir)))
    assert values(Star(spark, output_dir)[LEDGER], "cashflow_id") == ["NEW", "OLD"]
