"""Report tests using worked examples and edge cases that the sample data does not cover."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from starledger.plans.scenarios import Scenario, scenario_projection
from starledger.reports.cash import cash_use_pareto
from starledger.reports.executive import headline_findings
from starledger.reports.kpis import mart_quarterly_kpi, quarterly_trend
from starledger.reports.markets import (
    PERCENTILES,
    approx_delivery_percentiles,
    approx_distinct_counts,
)
from starledger.reports.products import product_contribution, top_skus_by_market
from tests.rows import entry, make_order, output, make_inventory_snapshot
from tests.support import (
    get_data_folder,
    connect_duckdb,
    read_json_lines,
    keyed,
    values,
)


@pytest.fixture(scope="module")
def uneven_year(make_star):
    sales = {202401: 1_802_500, 202404: 1_297_400, 202410: 2_450_000}
    cash_flows = {202401: 1_744_000, 202404: -1_227_484, 202407: -401_736}
    return make_star(
        fact_sales_order=[
            make_order(f"SO{month}", month, net_sales=amount, region_key=2)
            for month, amount in sales.items()
        ],
        fact_cashflow=[
            entry(f"CF{month}", month, amount) for month, amount in cash_flows.items()
        ],
    )


@pytest.fixture(scope="module")
def busy_quarter(make_star):
    months = (202401, 202402, 202403)
    return make_star(
        fact_sales_order=[
            make_order(net_sales=7_350_000, cogs="5378831.75", ordered_qty=2672)
        ],
        fact_production=[
            output(month, good=good_qty, capacity=980)
            for month, good_qty in zip(months, (911, 798, 978))
        ],
        fact_inventory=[
            make_inventory_snapshot(month, inventory_value=value)
            for month, value in zip(months, (773820, 767720, 651320))
        ],
        fact_cashflow=[entry(signed=353_274)],
    )


def test_trend_has_null_growth_after_empty_quarter_and_carries_cash_forward(
    spark, uneven_year
):
    trend_df = quarterly_trend(spark, uneven_year)
    assert values(
        trend_df, "quarter_seq", "sales_qoq_growth", "closing_cash", "cash_risk_band"
    ) == [
        (1, None, 1_744_000, "Stable"),
        (2, pytest.approx(-0.280222, abs=1e-6), 516_516, "Stable"),
        (3, -1, 114_780, "Watch"),
        (4, None, 114_780, "Watch"),
    ]


def test_quarterly_mart_reports_undefined_growth_as_zero(spark, uneven_year):
    growth = keyed(
        mart_quarterly_kpi(spark, uneven_year), "quarter_seq", "sales_qoq_growth"
    )
    assert growth == {1: 0, 2: -0.2802, 3: -1, 4: 0}


def test_quarterly_mart_overwrites_previous_output(
    spark, uneven_year, busy_quarter, tmp_path
):
    mart_quarterly_kpi(spark, uneven_year, tmp_path)
    q1_row = keyed(mart_quarterly_kpi(spark, busy_quarter, tmp_path), "quarter_seq")[1]
    assert (
        q1_row.gross_margin,
        q1_row.capacity_utilization,
        q1_row.inventory_turnover,
    ) == (0.2682, 0.914, 7.36)
    assert q1_row.avg_inventory_value == Decimal("730953.33")


def test_findings_are_written_as_one_json_object_with_unescaped_unicode(
    spark, uneven_year, tmp_path
):
    (row,) = headline_findings(spark, uneven_year, tmp_path).collect()
    assert (row.top_region, row.minimum_cash_quarter, row.latest_sales_growth) == (
        "西部",
        "Q03",
        0,
    )
    (document,) = read_json_lines(tmp_path / "findings.json")
    assert list(document) == list(row.asDict())
    assert "西部" in next((tmp_path / "findings.json").glob("part-*")).read_text(
        encoding="utf-8"
    )


def test_scenarios_use_rounded_baseline_margin(spark, busy_quarter):
    projection_df = scenario_projection(spark, busy_quarter)
    assert keyed(
        projection_df,
        "scenario",
        "sales",
        "closing_cash",
        "demand_verdict",
        "headroom_verdict",
    ) == {
        "Base": (8_085_000, pytest.approx(447_968.78, abs=0.01), "Covered", "Safe"),
        "Growth": (9_003_750, pytest.approx(231_384.12, abs=0.01), "Gap", "Alert"),
        "Stress": (6_350_400, pytest.approx(-82_073.53, abs=0.01), "Covered", "Alert"),
    }


def test_flat_scenario_meets_baseline_thresholds(spark, make_star):
    star = make_star(
        fact_sales_order=[make_order(net_sales="1000.10", cogs="700.07")],
        fact_cashflow=[entry(signed=300_000)],
    )
    (row,) = scenario_projection(
        spark, star, [Scenario("Flat", Decimal(0), Decimal(0), Decimal(0))]
    ).collect()
    assert (row.margin_verdict, row.profit_verdict, row.cash_verdict) == (
        "Improving",
        "Growing",
        "Above floor",
    )


def test_ties_share_a_rank_and_nulls_sort_last(spark, make_star):
    orders = [
        make_order(),
        make_order(product_key=2, gross_profit=100),
        make_order(product_key=3, net_sales=None),
    ]
    star = make_star(fact_sales_order=orders)
    ranks = keyed(product_contribution(spark, star), "sku", "sales_rank", "margin_rank")
    assert ranks == {"L1": (1, 1), "L2": (1, 2), "H1": (2, 3)}
    assert values(top_skus_by_market(spark, star, top=1), "sku", "market_share") == [
        ("L1", 0.5),
        ("L2", 0.5),
    ]


def test_cash_use_pareto_breaks_ties_by_label_with_nulls_last(spark, make_star):
    star = make_star(
        fact_cashflow=[
            entry(signed=-25, flow_category_cn=label) for label in (None, "b", "a", "B")
        ]
    )
    shares = keyed(cash_use_pareto(spark, star), "flow_category_cn", "cumulative_share")
    assert shares == {"B": 0.25, "a": 0.5, "b": 0.75, None: 1}


def test_approx_percentiles_are_within_half_percent_rank_error(spark):
    folder = get_data_folder("sf0.1")
    groups = connect_duckdb(folder).sql(
        """SELECT quarter_seq, channel_name, list_sort(list(delivery_days)), list_sort(list(net_sales))
           FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_channel USING (channel_key)
           WHERE delivery_days IS NOT NULL AND net_sales IS NOT NULL GROUP BY 1, 2"""
    )
    estimates = {
        row[:2]: row for row in approx_delivery_percentiles(spark, folder).collect()
    }
    for quarter, channel, days, sales in groups.fetchall():
        row = estimates.pop((quarter, channel))
        assert row.order_lines == len(days)
        for metric, sorted_values in (("days", days), ("sales", sales)):
            for percentile in PERCENTILES:
                left, right = (
                    bisect_fn(sorted_values, row[f"{metric}_p{percentile}"])
                    for bisect_fn in (bisect_left, bisect_right)
                )
                rank = percentile / 100 * len(sorted_values)
                tolerance = 0.005 * len(sorted_values) + 1
                assert (
                    left < right
                    and left <= rank + tolerance
                    and right >= rank - tolerance
                )
    assert not estimates


def test_approx_distinct_counts_are_within_five_percent_at_every_rollup_level(spark):
    folder = get_data_folder("sf0.1")
    exact_counts = connect_duckdb(folder).sql(
        """SELECT coalesce(month_label, business_quarter, 'Total'), coalesce(region_name, '(all)'),
                  count(*), count(DISTINCT order_id), count(DISTINCT product_key)
           FROM fact_sales_order JOIN dim_date ON order_date_key = date_key JOIN dim_region USING (region_key)
           GROUP BY ROLLUP (business_quarter, month_label), ROLLUP (region_name)"""
    )
    for actual, expected in zip(
        values(approx_distinct_counts(spark, folder)),
        sorted(exact_counts.fetchall()),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
