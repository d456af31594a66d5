"""Tests that multi-output jobs share table scans without changing the results for edge-case rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, sha2

from starledger import Star
from starledger.jobs.dataset import (
    compute_column_checksums,
    dataset_build,
    dataset_export,
)
from starledger.jobs.warehouse import warehouse_load
from starledger.model import (
    CONTROLS,
    INVENTORY,
    LEDGER,
    ORDERS,
    PRODUCTION,
    SUPPLY_PLAN,
)
from starledger.operators.repeats import distinct_versions, sorted_versions
from starledger.plans.supply import warehouse_space
from starledger.quality.acceptance import quality_report
from starledger.quality.outcome import ChecksFailed
from starledger.reports.kpis import (
    MONTHLY_MART,
    QUARTERLY_MART,
    mart_monthly_kpi,
    mart_quarterly_kpi,
)
from starledger.sources.clustering import cluster_order
from starledger.sources.csv_export import read_csv
from starledger.sources.tables import write_with_overflow_check
from tests.rows import (
    make_control_totals,
    entry,
    make_order_message,
    make_order,
    output,
    make_plan_row,
    make_inventory_snapshot,
)
from tests.support import with_row_counter, read_json_lines, keyed, values

EDGE_CASE_ORDERS = [
    *[make_order("COPIED")] * 3,
    *[make_order("TIED"), make_order("TIED"), make_order("TIED", cogs=None)],
    *[
        make_order("APART"),
        make_order("APART"),
        make_order("APART", 202409, product_key=2),
    ],
    *[make_order("MOVED"), make_order("MOVED", region_key=None)],
    *[make_order(None), make_order(None, 202402)],
    *[{"order_id": "BARE"}, {"order_id": "BARE", "order_date_key": 202401}],
    *[{"order_id": "BARE_COPY"}] * 2,
    make_order("ALONE", 202403),
]


def test_quality_report_scans_each_table_once_and_counts_edge_case_rows(
    spark, make_star, tmp_path
):
    star = make_star(
        fact_production=[output(), output(), output(209901, good=None)],
        fact_inventory=[
            make_inventory_snapshot(),
            make_inventory_snapshot(None, ending_inventory_qty=1),
            make_inventory_snapshot(202402, shipped_qty=None),
        ],
        fact_cashflow=[
            entry(),
            entry(),
            entry("CF2", date_key=None),
            entry("CF3", flow_direction=None),
        ],
        control_totals=make_control_totals(
            (1, "cash", "rent", 70), (1, "cash", "rent", -30), (1, "cash", None, 0)
        ),
    )
    instrumented = {
        table.name: with_row_counter(star[table])
        for table in (PRODUCTION, INVENTORY, LEDGER, CONTROLS)
    }
    checks_df = quality_report(
        spark,
        star.replace(**{name: df for name, (df, _) in instrumented.items()}),
        tmp_path,
    )
    metrics = keyed(checks_df, "check_name", "actual_value", "expected_value")
    assert (metrics["cash_inflow_total"], metrics["cash_outflow_total"]) == (
        (3000, 70),
        (0, 30),
    )
    assert (metrics["ending_cash"], metrics["production_inventory_balance"]) == (
        (4000, 40),
        (2, 0),
    )
    row_counts = read_json_lines(tmp_path / "quality_report.json")[0]["row_counts"]
    assert [
        row_counts[table.name] for table in (ORDERS, PRODUCTION, INVENTORY, LEDGER)
    ] == [0, 3, 3, 4]
    assert [rows_read.value for _, rows_read in instrumented.values()] == [3, 3, 4, 3]


def test_warehouse_space_allocation_scans_supply_plan_once(make_star, as_on_a_cluster):
    star = make_star(
        supply_plan=[
            make_plan_row(),
            make_plan_row(),
            make_plan_row(product=2, space_weight=None),
        ]
    )
    plan_df, rows_read = with_row_counter(star[SUPPLY_PLAN])
    assert keyed(
        warehouse_space(star.replace(supply_plan=plan_df)),
        "product_key",
        "allocated_qty",
    ) == {1: 520, 2: 0}
    assert rows_read.value == 3


@pytest.mark.parametrize(
    ("amounts", "oversized", "passes"),
    [([], [], 1), ([5, None], [], 1), ([5, None, -(10**12)], [-(10**12)], 2)],
)
def test_input_is_recomputed_only_to_report_decimal_overflows(
    make_star, tmp_path, amounts, oversized, passes
):
    inventory_df = make_star(
        fact_inventory=[
            make_inventory_snapshot(demand_qty=amount) for amount in amounts
        ]
    )[INVENTORY]
    input_df, rows_read = with_row_counter(
        inventory_df.withColumn(
            "inventory_value", col("demand_qty").cast("decimal(24,2)")
        )
    )
    written_df, overflow_df = write_with_overflow_check(
        input_df, str(tmp_path), INVENTORY
    )
    assert values(written_df, "inventory_value") == [
        5 if amount == 5 else None for amount in amounts
    ]
    assert values(overflow_df, "value") == oversized
    assert rows_read.value == passes * len(amounts)


@pytest.mark.parametrize(
    "intake",
    [
        [],
        [
            make_order_message(),
            make_order_message(),
            make_order_message("SO2", product_key=2, unit_cost=None),
        ],
    ],
)
def test_built_marts_match_marts_recomputed_from_facts(
    spark, make_star, tmp_path, intake
):
    control_totals = make_control_totals(
        (1, "cash", "sales_receipts", 3000), (1, "cash", None, -100)
    )
    dataset_build(
        spark,
        make_star(
            order_intake=intake,
            supply_plan=[make_plan_row()],
            control_totals=control_totals,
        ),
        tmp_path,
    )
    output_star = Star(spark, tmp_path)
    for name, job in {
        MONTHLY_MART: mart_monthly_kpi,
        QUARTERLY_MART: mart_quarterly_kpi,
    }.items():
        mart_df = output_star.as_stored(name)
        expected_df = job(spark, output_star)
        assert (mart_df.dtypes, values(mart_df)) == (
            expected_df.dtypes,
            values(expected_df),
        )
    assert values(output_star.as_stored("oversized_amounts")) == []


def test_export_scans_source_once_and_preserves_edge_case_rows_and_empty_tables(
    spark, make_star, tmp_path
):
    star = make_star(fact_sales_order=EDGE_CASE_ORDERS, fact_cashflow=[entry()])
    star = star.replace(
        fact_cashflow=star[LEDGER].repartition(2).where("amount IS NULL").distinct()
    )
    orders_df, rows_read = with_row_counter(star[ORDERS])
    checksums_df = dataset_export(
        spark, star.replace(fact_sales_order=orders_df), tmp_path, strict=True
    )
    assert values(checksums_df) == values(compute_column_checksums(star))
    assert rows_read.value == len(EDGE_CASE_ORDERS)


@pytest.mark.parametrize("kept", [0, 1], ids=["all rows lost", "one row lost"])
def test_export_fails_on_round_trip_mismatch(
    spark, make_star, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(
        "starledger.jobs.dataset.read_csv", lambda *args: read_csv(*args).limit(kept)
    )
    with pytest.raises(ChecksFailed, match="fact_cashflow.amount reads back changed"):
        dataset_export(
            spark,
            make_star(fact_cashflow=[entry(), entry("CF2")]),
            tmp_path,
            strict=True,
        )


def get_shuffle_bytes_written(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    executors = sc.statusStore().executorList(True)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))


@pytest.mark.parametrize(
    "max_per_key", [100, 2], ids=["sorted at once", "combined first"]
)
@pytest.mark.parametrize("orders", [EDGE_CASE_ORDERS, []], ids=["odd", "none"])
def test_sort_based_deduplication_matches_group_based(
    make_star, as_on_a_cluster, orders, max_per_key
):
    orders_df = make_star(fact_sales_order=orders)[ORDERS]
    versions_df = sorted_versions(
        orders_df, ORDERS.key, cluster_order(orders_df, ORDERS), max_per_key
    )
    assert values(versions_df) == values(distinct_versions(orders_df, ORDERS.key))


def test_warehouse_load_shuffles_fact_once_and_writes_sorted_files(
    spark, make_star, as_on_a_cluster, tmp_path
):
    star = make_star(
        fact_cashflow=[entry(), entry("CF1", 202402), entry("CF2"), entry("CF2")]
    )
    count = 2000
    # Concatenate hashes into a payload that compresses poorly, so that it dominates the shuffle size.
    payload = concat(*[sha2(concat_ws("/", "id", lit(i)), 512) for i in range(8)])
    extra_df = spark.range(count).crossJoin(make_star(fact_cashflow=[entry()])[LEDGER])
    extra_df = extra_df.withColumns(
        {"cashflow_id": md5(payload), "control_source": payload}
    ).drop("id")
    bytes_before = get_shuffle_bytes_written(spark)
    summary_df = warehouse_load(
        spark, star.replace(fact_cashflow=star[LEDGER].unionByName(extra_df)), tmp_path
    )
    assert get_shuffle_bytes_written(spark) - bytes_before < 1.5 * count * 8 * 128
    assert keyed(summary_df, "table_name")[LEDGER.name][1:] == (
        count + 4,
        1,
        2,
        count + 1,
    )
    files = sorted((tmp_path / f"{LEDGER.name}.parquet").glob("*/*.parquet"))
    ids = [
        cashflow_id
        for file in files
        for cashflow_id in pq.read_table(file)["cashflow_id"].to_pylist()
    ]
    assert len(files) > 1 and ids == sorted(ids)
