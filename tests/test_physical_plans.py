"""Physical plan tests for report efficiency: scan counts, column and partition pruning, and predicate pushdown."""

import re

import pytest

from starledger import Star
from starledger.measures.drillthrough import RECENT_PARTNER_ORDERS
from starledger.measures.evaluation import evaluate
from starledger.measures.selection import Selection
from starledger.model import FACTS, INVENTORY, LEDGER, ORDERS, STAR_TABLES, Table
from starledger.operators.repeats import deduplicate_with_counts, distinct_versions
from starledger.quality.acceptance import quality_report
from starledger.quality.constraints import check_required_fields, check_unique_keys
from starledger.reports.cash import cashflow_analysis, outflow_by_label
from starledger.reports.executive import headline_findings, monthly_trend
from starledger.reports.kpis import management_kpi_monthly
from starledger.reports.products import sales_mix, top_skus_by_market
from starledger.sources.tables import store_declared
from tests.support import get_data_folder, get_executed_plan, count_scanned_rows


def get_scanned_columns(df, table: Table) -> list[set[str]]:
    """Return the columns read by each scan of the table."""
    column_lists = re.findall(
        rf"FileScan parquet \[(.*?)\].*/{table.name}\.parquet", get_executed_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in column_lists]


def test_each_table_is_scanned_once_for_multiple_metrics(spark):
    star = Star(spark, get_data_folder("sf0.001"))
    assert [
        len(get_scanned_columns(management_kpi_monthly(spark, star), fact))
        for fact in FACTS
    ] == [1] * 4
    assert [
        len(get_scanned_columns(check_required_fields(spark, star), table))
        for table in STAR_TABLES
    ] == [1] * 8
    measures_df = evaluate(
        star,
        ["total_sales", "sales_qoq", "inventory_turnover", "ending_inventory"],
        ["quarter_seq"],
    )
    assert get_scanned_columns(measures_df, ORDERS) == [
        {"order_date_key", "net_sales", "cogs"}
    ]
    assert get_scanned_columns(measures_df, INVENTORY) == [
        {"month_key", "ending_inventory_qty", "inventory_value"}
    ]


def versions_of_orders(spark, star):
    return distinct_versions(star[ORDERS], ORDERS.key)


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (headline_findings, 1),
        (quality_report, 2),
        (versions_of_orders, 1),
        (check_unique_keys, 1),
    ],
)
def test_multi_action_job_scans_orders_expected_number_of_times(
    spark, as_on_a_cluster, job, passes
):
    star = Star(spark, get_data_folder("sf0.001"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(
        spark,
        star.replace(
            fact_sales_order=star[ORDERS].mapInArrow(count_rows, ORDERS.schema)
        ),
    ).collect()
    assert rows_read.value == passes * star[ORDERS].count()


def test_sales_mix_computes_quarter_totals_without_rescanning_orders(
    spark, as_on_a_cluster
):
    mix_df = sales_mix(spark, get_data_folder("sf0.001"))
    mix_df.collect()
    assert (
        get_executed_plan(mix_df)
        .partition("+- == Initial Plan")[0]
        .count(f"{ORDERS.name}.parquet")
        == 1
    )


def test_cashflow_analysis_computes_balances_without_rescanning_ledger(
    spark, as_on_a_cluster
):
    assert (
        len(
            count_scanned_rows(
                cashflow_analysis(spark, get_data_folder("sf0.001")), LEDGER
            )
        )
        == 1
    )


def test_duplicates_are_counted_in_one_shuffle(spark):
    assert (
        get_executed_plan(
            deduplicate_with_counts(Star(spark, get_data_folder("sf0.001"))[ORDERS])
        ).count("Exchange")
        == 1
    )


def test_unused_fact_table_is_not_scanned(spark):
    assert (
        get_scanned_columns(monthly_trend(spark, get_data_folder("sf0.001")), INVENTORY)
        == []
    )


def test_filters_are_pushed_down_and_columns_are_pruned(spark):
    outflows_df = outflow_by_label(Star(spark, get_data_folder("sf0.001")))
    assert get_scanned_columns(outflows_df, LEDGER) == [
        {"flow_direction", "flow_category_cn", "amount"}
    ]
    assert "EqualTo(flow_direction,Outflow)" in get_executed_plan(outflows_df)


def test_fact_partitions_are_pruned_to_required_months(spark, tmp_path):
    source_star = Star(spark, get_data_folder("sf0.001"))
    star = source_star.replace(
        fact_sales_order=store_declared(source_star[ORDERS], str(tmp_path), ORDERS)
    )
    assert "dynamicpruning" in get_executed_plan(
        Selection(RECENT_PARTNER_ORDERS).rows(star, ORDERS)
    )
    growth_df = evaluate(star, ["sales_qoq"], where={"quarter_seq": 14})
    (partition_filter,) = re.findall(
        r"PartitionFilters: \[(order_date_key.*?)\]", get_executed_plan(growth_df)
    )
    assert re.findall(r"\b20\d{4}\b", partition_filter) == [
        "202505",
        "202506",
        "202507",
        "202508",
        "202509",
        "202510",
    ]


def test_top_skus_applies_window_group_limit_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(top_skus_by_market(spark, get_data_folder("sf0.001"))),
    )
