import pytest

from starledger import cli
from tests.support import get_data_folder, values


def test_command_parses_options_and_saves_result(spark, tmp_path):
    args = [
        "--measures",
        "total_sales",
        "--by",
        "quarter_seq",
        "--where",
        '{"quarter_seq": [2, 3]}',
    ]
    exit_code = cli.main(
        [
            "adhoc_measure_query",
            "--source",
            get_data_folder("sf0.001"),
            *args,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert exit_code == 0
    assert values(spark.read.parquet(f"{tmp_path}/out"), "quarter_seq") == [2, 3]


def test_run_sql_can_query_tables_and_views(spark, tmp_path):
    statement = (
        "SELECT count(*) FROM vw_management_kpi_monthly JOIN dim_date USING (date_key)"
    )
    cli.main(
        [
            "run_sql",
            "--source",
            get_data_folder("sf0.001"),
            "--statement",
            statement,
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert values(spark.read.parquet(f"{tmp_path}/out")) == [(42,)]


def test_failed_checks_exit_with_code_one_and_print_results(spark, tmp_path, capsys):
    assert cli.main(["release_gate", "--source", str(tmp_path)]) == 1
    captured = capsys.readouterr()
    assert (
        "release_status" in captured.out and "FAIL dim_date is missing" in captured.err
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_commands())
