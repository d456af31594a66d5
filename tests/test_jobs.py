import datetime
from functools import partial

import pytest
from pyspark.sql.functions import lit

from starledger import Star
from starledger.concurrency import run_concurrently
from starledger.jobs.catalog import publish_catalog
from starledger.jobs.dataset import dataset_build
from starledger.jobs.warehouse import VIEWS, warehouse_load
from starledger.jobs.workbook import workbook_refresh
from starledger.model import FACTS, LEDGER, ORDERS, STAR_TABLES
from starledger.quality.outcome import ChecksFailed
from starledger.reports.executive import monthly_trend
from starledger.sources.tables import SchemaMismatchError, store_declared
from tests.rows import (
    make_control_totals,
    entry,
    make_order_message,
    make_order,
    make_plan_row,
    make_inventory_snapshot,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_folder,
    read_json_lines,
    keyed,
    get_reference_sql_path,
    values,
)


def test_dataset_build_writes_outputs_before_failing_and_rerun_overwrites_them(
    spark, make_star, tmp_path
):
    control_totals = make_control_totals(
        (1, "sales", "L", 3000),
        (1, "cash", "sales_receipts", 3000),
        (1, "closing", None, 3000),
    )
    inputs = {
        "supply_plan": [make_plan_row(planned_units=15), make_plan_row(product=99)],
        "control_totals": control_totals,
    }
    overflow_order = make_order_message(
        "OLD", day="2024-09-01", ordered_qty=1, net_sales=2 * 10**10
    )
    with pytest.raises(ChecksFailed, match="amounts_fit_columns.*sales_total"):
        dataset_build(
            spark,
            make_star(order_intake=[overflow_order], **inputs),
            tmp_path,
            strict=True,
        )
    assert values(Star(spark, tmp_path).as_stored("oversized_amounts")) == [
        (
            ORDERS.name,
            '{"order_id":"OLD"}',
            "unit_price",
            2 * 10**10,
            "too large for decimal(12,2)",
        )
    ]
    assert (
        read_json_lines(tmp_path / "quality" / "quality_report.json")[0][
            "overall_status"
        ]
        == "FAIL"
    )

    order_messages = [
        make_order_message("B"),
        make_order_message("A", shipped_qty=1),
        make_order_message("C", day="2024-02-01"),
        make_order_message("STRAY", region_key=9),
    ]
    summary_df = dataset_build(
        spark,
        make_star(order_intake=order_messages, **inputs),
        tmp_path,
        months=12,
        strict=True,
    )
    assert values(summary_df)[:2] == [
        (1, 3, 3000, 30, 15, 15, 0, 3000),
        (2, 0, 0, 0, 0, 0, 0, 3000),
    ]

    output_star = Star(spark, tmp_path)
    assert keyed(
        output_star[ORDERS], "order_id", "shipped_qty", "shipped_date", "order_status"
    ) == {
        "A": (10, datetime.date(2024, 1, 18), "Completed"),
        "B": (5, datetime.date(2024, 1, 18), "Partial"),
        "C": (0, None, "Backorder"),
    }
    assert all(
        sorted(output_star.as_stored(table.name).columns) == sorted(table.columns)
        for table in STAR_TABLES
    )
    assert values(output_star.as_stored("refused_orders"), "order_id", "reason") == [
        ("STRAY", "not_in_dim_region")
    ]
    export_dir = tmp_path / "export" / "tables"
    manifest_files = {
        name
        for record in read_json_lines(tmp_path / "export" / "manifest.json")
        for name in record["files"]
    }
    assert manifest_files == {
        str(file.relative_to(export_dir)) for file in export_dir.glob("*/*.csv")
    }
    assert len({name.partition("/")[0] for name in manifest_files}) == 10
    assert (
        read_json_lines(tmp_path / "quality" / "findings.json")[0]["fill_rate"] == 0.5
    )


def test_warehouse_load_reconciles_row_counts_and_registers_views(
    spark, make_star, tmp_path
):
    warehouse_load(
        spark, make_star(fact_sales_order=[make_order("OLD", 202409)]), tmp_path
    )
    orders = [
        *[make_order("REPEATED")] * 3,
        make_order("CONTESTED"),
        make_order("CONTESTED", cogs=None),
        make_order("OVERSHIPPED", shipped_qty=11),
        make_order("UNKNOWN_KEYS_LOAD", 209901, product_key=99),
    ]
    star = make_star(
        fact_sales_order=orders,
        fact_inventory=[make_inventory_snapshot(ending_inventory_qty=1)],
        fact_cashflow=[entry(), entry("CF2", flow_direction="inflow")],
    )
    counts_by_table = {
        name: counts
        for name, *counts in warehouse_load(spark, star, tmp_path).collect()
    }
    assert [counts_by_table[fact.name] for fact in FACTS] == [
        [7, 2, 3, 2],
        [0, 0, 0, 0],
        [1, 0, 1, 0],
        [2, 0, 1, 1],
    ]
    assert values(
        Star(spark, tmp_path / "rejected").as_stored(ORDERS.name), "order_id", "reason"
    ) == [
        ("CONTESTED", "cogs_required"),
        ("CONTESTED", "key_unique"),
        ("OVERSHIPPED", "shipped_in_range"),
    ]
    assert all(spark.catalog.tableExists(view) for view in VIEWS)
    assert values(
        spark.sql(
            "SELECT sum(net_sales), max(closing_cash) FROM vw_management_kpi_monthly"
        )
    ) == [(1000, 1000)]


def test_published_views_match_reports_and_reflect_inserts_in_new_session(
    spark, make_star, tmp_path
):
    publish_catalog(
        spark,
        make_star(fact_sales_order=[make_order("OLD")]),
        "published",
        tmp_path / "a b'c",
    )
    star = Star(spark, get_data_folder("sf0.001"))
    publish_catalog(spark, star, "published", tmp_path / "a b'c")
    new_session = spark.newSession()

    def assert_view_matches_report(name: str) -> None:
        view_df = new_session.table(f"published.{name}")
        report_df = VIEWS[name](spark, star)
        assert view_df.dtypes == report_df.dtypes
        assert_same_rows(view_df.collect(), report_df.collect())

    run_concurrently(
        spark, [partial(assert_view_matches_report, name) for name in VIEWS]
    )
    new_session.sql(
        "INSERT INTO published.fact_cashflow (date_key, flow_category) VALUES (202401, 'new')"
    )
    assert (
        new_session.table("published.vw_cashflow_analysis")
        .where("flow_category = 'new'")
        .count()
        == 1
    )


def test_warehouse_load_reads_tables_partitioned_by_month(spark, make_star, tmp_path):
    star = make_star(fact_sales_order=[make_order()])
    run_concurrently(
        spark,
        [
            partial(store_declared, star[table], str(tmp_path), table)
            for table in STAR_TABLES
        ],
    )
    loaded_counts = keyed(warehouse_load(spark, tmp_path), "table_name", "rows_loaded")
    assert [loaded_counts[fact.name] for fact in FACTS] == [1, 0, 0, 0]


def test_warehouse_load_fails_on_schema_mismatch_before_writing(
    spark, make_star, tmp_path
):
    star = make_star()
    invalid_ledger_df = (
        star[LEDGER].drop("amount").withColumn("date_key", lit("2024-01"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="date_key is string, declared bigint; amount is missing",
    ):
        warehouse_load(spark, star.replace(fact_cashflow=invalid_ledger_df), tmp_path)
    assert not list(tmp_path.iterdir())


def test_workbook_refresh_writes_all_sheets_for_quarter_and_scenario(spark, tmp_path):
    data_dir = get_data_folder("sf0.001")
    trend_df = workbook_refresh(
        spark,
        data_dir,
        tmp_path,
        focus_quarter=9,
        scenario="Stress",
        added_capacity=10**9,
    )
    assert_matches_sql(trend_df, get_reference_sql_path(monthly_trend), data_dir)
    sheets = Star(spark, tmp_path)
    assert len(list(tmp_path.glob("*.parquet/_SUCCESS"))) == 13
    assert values(sheets.as_stored("order_details"), *ORDERS.columns) == values(
        Star(spark, data_dir)[ORDERS]
    )
    assert set(values(sheets.as_stored("stock_alerts"), "quarter_seq")) == {9}
    assert set(values(sheets.as_stored("scenario_results"), "scenario")) == {"Stress"}
    assert (
        min(values(sheets.as_stored("scenario_results"), "monthly_capacity")) >= 10**9
    )
    with pytest.raises(ValueError, match="Unknown scenario"):
        workbook_refresh(spark, data_dir, scenario="Boom")
