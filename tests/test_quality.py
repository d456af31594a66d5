"""Data quality tests: valid tables pass every check, and each injected defect fails the corresponding check."""

from decimal import Decimal
from functools import partial

import pytest

from starledger import Star
from starledger.concurrency import run_concurrently
from starledger.model import CONTROLS, ORDERS, PRODUCTION, REGIONS, STAR_TABLES
from starledger.quality import acceptance, constraints, reconciliation
from starledger.quality.outcome import ChecksFailed
from tests.rows import VALID_FACTS, entry, make_order, make_inventory_snapshot
from tests.support import create_df, read_json_lines, keyed, values

CHECKS = (
    partial(acceptance.quality_report, months=12),
    partial(acceptance.warehouse_quality_checks, months=12),
    acceptance.workbook_checks,
    acceptance.release_gate,
    constraints.check_unique_keys,
    constraints.check_required_fields,
    constraints.check_orphan_keys,
    constraints.row_rule_summary,
    constraints.check_value_ranges,
    reconciliation.check_control_totals,
    reconciliation.check_cash_rollforward,
    reconciliation.reconcile_reports,
)
VIOLATION_QUERIES = (
    constraints.check_row_rules,
    reconciliation.check_inventory_balance,
    reconciliation.reconcile_facts,
)


@pytest.fixture
def sound_plus(make_star):
    return lambda **extra_rows: make_star(
        **{
            name: [*rows, *extra_rows.get(name, [])]
            for name, rows in VALID_FACTS.items()
        }
    )


def failures(result_df, *columns):
    return values(result_df.where("status = 'FAIL'"), *columns)


def test_valid_tables_pass_all_checks(spark, sound_plus):
    star = sound_plus()
    checks = (*CHECKS, *VIOLATION_QUERIES)
    results = run_concurrently(
        spark,
        [
            partial(lambda check: check(spark, star).collect(), check)
            for check in checks
        ],
    )
    for check, rows in zip(checks, results):
        assert bool(rows) == (check in CHECKS), check
        assert all(
            "PASS" in tuple(row) and "FAIL" not in tuple(row) for row in rows
        ), check


def test_workbook_checks_require_cash_balance_for_every_quarter(spark, make_star):
    star = make_star(**{**VALID_FACTS, CONTROLS.name: VALID_FACTS[CONTROLS.name][:-1]})
    assert failures(acceptance.workbook_checks(spark, star)) == [
        ("quarters_with_cash_balance", 3, 4, "FAIL")
    ]


def test_unique_key_check_distinguishes_duplicates_from_conflicts(spark, sound_plus):
    star = sound_plus(
        fact_sales_order=[make_order("SO1"), make_order("SO2"), make_order("so1")]
    )
    result_df = constraints.check_unique_keys(spark, star)
    assert failures(result_df, "table_name", "surplus_rows", "conflicting_keys") == [
        (ORDERS.name, 2, 1)
    ]


def test_length_limits_count_code_points_and_empty_string_is_not_null(
    spark, sound_plus
):
    star = sound_plus(
        fact_sales_order=[
            make_order("📦" * 12, order_status=""),
            make_order("x" * 13, cogs=None),
        ]
    )
    result_df = constraints.check_required_fields(spark, star)
    assert failures(result_df, "column_name", "null_count", "too_long_count") == [
        ("cogs", 1, 0),
        ("order_id", 0, 1),
    ]


def test_row_with_two_orphan_keys_counts_once_overall(spark, sound_plus):
    result_df = constraints.check_orphan_keys(
        spark,
        sound_plus(fact_sales_order=[make_order("X", product_key=9, region_key=None)]),
    )
    assert failures(result_df, "dim_table", "orphan_rows", "null_key_rows") == [
        ("any", 1, 1),
        ("dim_product", 1, 0),
        ("dim_region", 1, 1),
    ]


def test_invalid_rows_are_written_with_violated_rules(spark, sound_plus, tmp_path):
    orders = [
        make_order("SO1"),
        make_order("NULL", cogs=None),
        make_order("ORPHAN", 209901),
        make_order("FLAG", on_time_flag=2),
    ]
    star = sound_plus(fact_sales_order=orders)
    checks = (
        constraints.check_unique_keys,
        constraints.check_required_fields,
        constraints.check_orphan_keys,
        constraints.check_value_ranges,
    )
    run_concurrently(spark, [partial(check, spark, star, tmp_path) for check in checks])

    def read_violations(suffix, *columns):
        return values(
            Star(spark, tmp_path).as_stored(f"{ORDERS.name}_{suffix}"),
            "order_id",
            *columns,
        )

    assert read_violations("repeated_order_id") == ["SO1", "SO1"]
    assert read_violations("incomplete", "broken_rules") == [("NULL", ["cogs"])]
    assert read_violations("orphans", "broken_rules") == [("ORPHAN", ["dim_date"])]
    assert read_violations("out_of_range", "broken_rules") == [
        ("FLAG", ["on_time_flag_values", "on_time_formula"])
    ]


def test_null_operand_violates_rule_and_summary_covers_every_rule(
    spark, sound_plus, tmp_path
):
    violations_df = constraints.check_row_rules(
        spark, sound_plus(fact_sales_order=[make_order("X", cogs=None)] * 2), tmp_path
    )
    assert values(violations_df) == [(ORDERS.name, "X", "cogs_not_negative", 2)]
    summary_df = Star(spark, tmp_path).as_stored("row_rule_summary")
    assert summary_df.count() == 6 and failures(
        summary_df, "rule_name", "breaches"
    ) == [("cogs_not_negative", 2)]


def test_inventory_rolls_forward_across_year_end_but_not_missing_months(
    spark, make_star
):
    star = make_star(
        fact_inventory=[
            make_inventory_snapshot(202312),
            make_inventory_snapshot(202401),
            make_inventory_snapshot(202403, ending_inventory_qty=69),
        ]
    )
    assert values(reconciliation.check_inventory_balance(spark, star)) == [
        (202401, 1, 0, -70),
        (202403, 1, 1, None),
    ]


def test_one_cent_discrepancy_fails_control_total_and_subsequent_balances(
    spark, sound_plus
):
    star = sound_plus(fact_cashflow=[entry("CF9", 202405, 0.01)])
    discrepancies = failures(
        reconciliation.check_control_totals(spark, star),
        "quarter_seq",
        "member_code",
        "difference",
    )
    assert discrepancies == [
        (2, "fact_cashflow", 1),
        (2, "sales_receipts", Decimal("0.01")),
    ]
    statuses = keyed(
        reconciliation.check_cash_rollforward(spark, star),
        "quarter_seq",
        "reconciliation_status",
    )
    assert statuses == {1: "PASS", 2: "FAIL", 3: "FAIL", 4: "FAIL"}


def test_warehouse_checks_fail_empty_fact_totals_and_list_failures_first(
    spark, make_star
):
    result_df = acceptance.warehouse_quality_checks(
        spark, make_star(**{**VALID_FACTS, "fact_sales_order": []}), months=12
    )
    assert failures(result_df, "position", "check_name", "actual_value") == [
        (1, "H_family_total", None),
        (2, "L_family_total", None),
        (3, "sales_total", None),
    ]


def test_compare_reports_flags_mismatches_by_key(spark):
    left_df = create_df(
        spark,
        "k int, x double",
        [(1, 0.5), (2, 0.5), (3, None), (4, None), (5, None), (6, 1.0), (6, 1.0)],
    )
    right_df = create_df(
        spark,
        "k int, x double",
        [(1, 0.49991), (2, 0.4999), (3, None), (4, 0.0), (6, 1.0), (None, 1.0)],
    )
    result_df = reconciliation.compare_reports(
        {"old": left_df, "new": right_df}, ["k"], {"x": Decimal("0.0001")}
    )
    assert result_df.columns == ["k", "kpi", "old_value", "new_value", "status"]
    assert failures(result_df, "k") == [2, 4, 5, 6, None]


def test_strict_quality_report_writes_output_before_raising(
    spark, sound_plus, tmp_path
):
    star = sound_plus(
        fact_inventory=[make_inventory_snapshot(202402, shipped_qty=None)]
    )
    with pytest.raises(ChecksFailed) as exc_info:
        acceptance.quality_report(spark, star, tmp_path, months=12, strict=True)
    assert exc_info.value.failures == ["production_inventory_balance"]
    assert exc_info.value.result.count() == 13

    (report,) = read_json_lines(tmp_path / "quality_report.json")
    assert report["coverage"] == {
        "start_month": "2024-01",
        "end_month": "2024-12",
        "months": 12,
        "quarters": 4,
    }
    assert (
        report["overall_status"],
        report["row_counts"]["fact_inventory"],
        len(report["findings"]),
    ) == ("FAIL", 3, 16)
    assert [check["status"] for check in report["checks"]] == ["FAIL", *["PASS"] * 12]
    (checks_file,) = (tmp_path / "checks.csv").glob("part-*")
    assert (
        checks_file.read_text().splitlines()[1]
        == "production_inventory_balance,1.00,0.00,FAIL"
    )


def test_release_gate_reports_all_failures_together(spark, sound_plus):
    valid_star = sound_plus()
    tables = {
        table.name: valid_star[table]
        for table in (*STAR_TABLES, CONTROLS)
        if table is not PRODUCTION
    }
    with pytest.raises(ChecksFailed) as exc_info:
        acceptance.release_gate(
            spark,
            Star(spark, **{**tables, REGIONS.name: valid_star[REGIONS].limit(0)}),
            strict=True,
        )
    assert exc_info.value.failures == [
        "fact_production is missing",
        "dim_region is empty",
        "quarter 1 production_row_gap -2.00",
    ]
    assert values(exc_info.value.result, "status", "release_status") == [
        ("FAIL", "FAIL"),
        *[("PASS", "FAIL")] * 3,
    ]
