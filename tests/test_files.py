"""Tests for CSV loading, CSV export and file manifests. The malformed lines are synthetic test data."""

import datetime
import hashlib
from decimal import Decimal

import pytest

from starledger import Star
from starledger.jobs.dataset import dataset_export
from starledger.model import LANDING, LEDGER, REGIONS
from starledger.sources.csv_export import read_csv
from starledger.sources.csv_load import (
    csv_load_inferred,
    import_csv_folder,
    read_with_inferred_schema,
    load_landed_files,
    read_numbered_lines,
)
from starledger.sources.manifest import hash_files, read_manifest, record_manifest
from tests import by_hand
from tests.rows import entry
from tests.support import (
    assert_same_rows,
    get_data_folder,
    keyed,
    session_settings,
    values,
)

VALID_LINES = [
    'CF1,202401,2024-01-18,1,Inflow,fees,"门店, ""线上""",1.5,1.50, padded \r',
    '"CF2", 202401 ," 2024-02-29 ",  ,,"",\\,"12.500",-0012,"a,b"',
    "#CF3,9223372036854775807,,2.0,,,,999999999999.99,,",
    ",,,,,,,,,",
    *["CF4,,,,,,,,,"] * 2,
    "\ufffeCFG,,,,,,,,,cut\uffff\ufdd0off",
]
MALFORMED_LINES = {
    " ": "1 fields",
    "\t": "1 fields",
    "  \r": "1 fields",
    "CF5,202401": "2 fields",
    "CF6,,,,,,,,,,": "11 fields",
    "CF7,n/a,,,,,,,,": "date_key is no bigint",
    "CF8,,2023-02-29,,,,,,,": "transaction_date is no date",
    "CF9,,2024-01,,,,,,,": "transaction_date is no date",
    "CFA,,,2147483648,,,,,,": "quarter_seq is no int",
    "CFB,,,1.5,,,,,,": "quarter_seq is no int",
    "CFC,,,,,,,1e3,,": "amount is no decimal(14,2)",
    "CFD,,,,,,,1.005,,": "amount is no decimal(14,2)",
    'CFE,,,,,,,"1,000",,': "amount is no decimal(14,2)",
    "CFF,,,,,,,,1000000000000,\r": "signed_amount is no decimal(14,2)",
    ",".join(LEDGER.columns): "date_key is no bigint",
}


def test_every_data_line_is_either_loaded_or_rejected(spark, tmp_path):
    (tmp_path / LEDGER.name).mkdir()
    lines = [",".join(LEDGER.columns), *VALID_LINES, "", "\r", *MALFORMED_LINES]
    (tmp_path / LEDGER.name / "ledger.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / LEDGER.name / "empty.csv").write_text(f"{lines[0]}\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        loaded_df = load_landed_files(spark, tmp_path, tmp_path / "out")[LEDGER]
    assert_same_rows(
        loaded_df.collect(),
        [by_hand.parse_csv_line(line, LEDGER) for line in VALID_LINES],
    )
    rejected_df = Star(spark, tmp_path / "out" / "rejected").as_stored(LEDGER.name)
    assert values(rejected_df) == sorted(
        ("ledger.csv", *line_and_reason) for line_and_reason in MALFORMED_LINES.items()
    )


def test_inferred_types_match_reference_on_sample_files(spark):
    star = Star(spark, get_data_folder("sf0.01"))
    records_by_file, expected = {}, []
    for file_name, _, line_text in values(
        star[LANDING], "file_name", "line_no", "line_text"
    ):
        records_by_file.setdefault(file_name, []).append(by_hand.cells(line_text))
    for file_name, (header, *records) in records_by_file.items():
        for index, column in enumerate(header):
            cell_types = [
                by_hand.infer_cell_type(record[index])
                for record in records
                if len(record) == len(header)
            ]
            non_empty_types = set(cell_types) - {"empty"}
            type_counts = [
                cell_types.count(cell_type)
                for cell_type in ("empty", "number", "date", "text")
            ]
            expected.append(
                (
                    file_name,
                    index + 1,
                    column,
                    non_empty_types.pop() if len(non_empty_types) == 1 else "text",
                    *type_counts,
                )
            )
    assert_same_rows(csv_load_inferred(spark, star).collect(), expected)


def test_reads_csv_file_with_inferred_schema(spark, tmp_path):
    csv_text = 'month,"the, day",amount,mixed,blank\r\n2022-01, 2022-01-31,-1.125, 7 ,\r\nshort\n2022-02,,"30",1e3, \n'
    (tmp_path / "a.csv").write_bytes(csv_text.encode())
    (tmp_path / "b.csv").write_text("other\n1\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "40"}):
        df = read_with_inferred_schema(
            read_numbered_lines(spark, str(tmp_path)), "a.csv"
        )
    assert df.columns == ["month", "the, day", "amount", "mixed", "blank"]
    assert values(df) == [
        ("2022-01", datetime.date(2022, 1, 31), Decimal("-1.125"), " 7 ", None),
        ("2022-02", None, 30, "1e3", " "),
    ]


def test_folder_import_returns_one_row_per_cell(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b+.csv").write_bytes(
        b'"x,y",z\r\n -1.50 ,2024-02-29\r\n\r\n \n1e3,"2025-02-30"\n, \n'
    )
    (tmp_path / "in" / "b.csv").write_text("other\n7\n")
    assert values(import_csv_folder(spark, tmp_path / "in", tmp_path / "out")) == [
        ("a b+.csv", 2, 1, "x,y", -1.5, None, None),
        ("a b+.csv", 2, 2, "z", None, datetime.date(2024, 2, 29), None),
        ("a b+.csv", 5, 1, "x,y", None, None, "1e3"),
        ("a b+.csv", 5, 2, "z", None, None, "2025-02-30"),
        ("a b+.csv", 6, 1, "x,y", None, None, None),
        ("a b+.csv", 6, 2, "z", None, None, " "),
        ("b.csv", 2, 1, "other", 7, None, None),
    ]
    assert values(Star(spark, tmp_path / "out").as_stored("rejected_lines")) == [
        ("a b+.csv", 4, " ")
    ]


def test_export_round_trips_and_overwrites_previous_export(spark, make_star, tmp_path):
    edge_case_strings = [
        "a,b",
        '"',
        'say ""hi""',
        "two\nlines",
        "cr\r\nlf",
        " outer ",
        "back\\slash",
        "#",
        "西部 📦",
        None,
    ]
    star = make_star(
        fact_cashflow=[
            entry(text or "CF1", control_source=text) for text in edge_case_strings
        ]
        * 2
    )
    dataset_export(spark, make_star(fact_cashflow=[entry("OLD")]), tmp_path)
    dataset_export(spark, star, tmp_path, strict=True)

    tables_dir = tmp_path / "tables"
    assert values(
        read_csv(spark, str(tables_dir / LEDGER.name), LEDGER.schema)
    ) == values(star[LEDGER])
    assert all(
        file.read_bytes().startswith(b"region_key,region_name,region_tier\n")
        for file in tables_dir.glob(f"{REGIONS.name}/*.csv")
    )
    manifest = keyed(
        read_manifest(spark, str(tmp_path / "manifest.json")), "file_name", "sha256"
    )
    assert manifest == {
        str(file.relative_to(tables_dir)): hashlib.sha256(file.read_bytes()).hexdigest()
        for file in tables_dir.glob("*/*.csv")
    }


@pytest.mark.parametrize("block_bytes", [1000, 8], ids=["held whole", "streamed"])
def test_files_are_hashed_from_raw_bytes(spark, tmp_path, block_bytes):
    folder = tmp_path / "a b+é"
    files = {
        "one.csv": b"h\r\n\n\xff\xfe\nno line feed",
        "sub/100% 表.csv": "表\n".encode() * 5,
        "empty.csv": b"",
    }
    files |= {"_c.csv": b"1\n", ".d.csv": b"2\n", "_old/e.csv": b"3\n"}
    for name, content in {**files, "notes.txt": b"not asked for"}.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content)
    assert keyed(
        hash_files(spark, str(folder), "*.csv", block_bytes),
        "file_name",
        "line_count",
        "byte_size",
        "sha256",
    ) == {
        name: (content.count(b"\n"), len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }


def test_manifest_is_empty_when_no_files_match(spark, tmp_path):
    assert record_manifest(spark, str(tmp_path), "*.csv").isEmpty()
