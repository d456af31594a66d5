import pytest
from pyspark.sql.functions import count_distinct

from starledger.functions.numbers import ratio
from starledger.measures.analyses import adhoc_measure_query
from starledger.measures.dashboards import (
    dashboard_overview,
    dashboard_product_channel,
    dashboard_supply_cash,
)
from starledger.measures.definitions import MEASURES, Measure, Span, Term
from starledger.measures.drillthrough import order_drillthrough
from starledger.measures.evaluation import evaluate
from starledger.model import ALL, ORDERS
from starledger.operators import joins
from tests.rows import entry, make_order, output, make_inventory_snapshot
from tests.support import keyed, values


@pytest.fixture(scope="module")
def star(make_star):
    return make_star(
        fact_sales_order=[
            make_order("A", 202401),
            make_order(
                "A",
                202402,
                channel_key=2,
                net_sales=500,
                shipped_qty=5,
                on_time_flag=None,
                delivery_days=13,
            ),
            make_order("B", 202405, product_key=3, net_sales=3000),
            make_order("STRAY", None, channel_key=99, net_sales=7),
        ],
        fact_production=[
            output(202401, defect_units=10),
            output(202402, good=None, defect_units=5),
        ],
        fact_inventory=[
            make_inventory_snapshot(202401, inventory_value=0, stockout_qty=4),
            make_inventory_snapshot(
                202403, inventory_value=500, ending_inventory_qty=30, days_of_supply=10
            ),
            make_inventory_snapshot(
                202403,
                2,
                inventory_value=100,
                ending_inventory_qty=5,
                days_of_supply=20,
            ),
            make_inventory_snapshot(202405),
        ],
        fact_cashflow=[
            entry("CF1", 202401, 900),
            entry("CF2", 202402, -200),
            entry("CF3", 202404, -50),
        ],
    )


def test_evaluates_all_named_measures_for_one_quarter(spark, star):
    (row,) = adhoc_measure_query(spark, star, by=[], where={"quarter_seq": 1}).collect()
    assert row.asDict() == {
        "total_sales": 1500,
        "gross_profit": 800,
        "gross_margin": 800 / 1500,
        "cogs": 1200,
        "ordered_units": 20,
        "shipped_units": 15,
        "fill_rate": 0.75,
        "on_time_order_rate": 0.5,
        "average_delivery_days": 10,
        "average_selling_price": 100,
        "produced_units": 95,
        "capacity_units": 200,
        "capacity_utilization": 0.475,
        "ending_inventory": 35,
        "inventory_value": 600,
        "days_of_supply": 15,
        "stockout_units": 4,
        "inventory_turnover": 4,
        "cash_inflow": 900,
        "cash_outflow": 200,
        "net_cashflow": 700,
        "closing_cash": 700,
        "sales_qoq": None,
        "previous_sales": None,
        "warehouse_utilization": 105 / 600,
    }
    assert list(row.asDict()) == list(MEASURES)


def test_closing_cash_carries_forward_but_ending_inventory_does_not(star):
    result_df = evaluate(
        star, ["ending_inventory", "closing_cash", "sales_qoq"], ["quarter_seq"]
    )
    assert values(result_df) == [
        (1, 35, 700, None),
        (2, None, 650, 1),
        (3, None, 650, -1),
        (4, None, 650, None),
    ]


def test_prior_periods_bypass_date_filter_and_cash_ignores_channel_filter(star):
    filters = {"business_quarter": ["Q02"], "channel_name": "Web"}
    assert values(
        evaluate(star, ["total_sales", "sales_qoq", "closing_cash"], where=filters)
    ) == [(3000, 2, 650)]


def test_unrelated_facts_repeat_across_dimension_members_and_unmapped_keys(star):
    assert keyed(
        evaluate(star, ["total_sales", "closing_cash"], ["channel_name"]),
        "channel_name",
        "total_sales",
        "closing_cash",
    ) == {
        "Web": (4000, 650),
        "Shops": (500, 650),
        "Dealers": (None, 650),
        "Unmapped": (7, 650),
    }
    assert values(
        evaluate(star, ["closing_cash"], ["sku"], {"product_family": "L"})
    ) == [("L1", 650), ("L2", 650)]


def test_orders_join_only_to_inventory_of_same_product(star, as_on_a_cluster):
    result_df = evaluate(
        star, ["total_sales", "stockout_units", "closing_cash"], ["sku", "order_id"]
    )
    assert values(result_df) == [
        ("H1", "B", 3000, None, 650),
        ("L1", "A", 1500, 4, 650),
        ("L1", "STRAY", 7, 4, 650),
    ]


def test_ids_from_two_facts_are_unioned_not_cross_joined(star):
    result_df = evaluate(
        star, ["total_sales", "net_cashflow"], ["sku", "order_id", "cashflow_id"]
    )
    assert values(result_df) == [
        (ALL, ALL, "CF1", 4507, 900),
        (ALL, ALL, "CF2", 4507, -200),
        (ALL, ALL, "CF3", 4507, -50),
        ("H1", "B", ALL, 3000, 650),
        ("L1", "A", ALL, 1500, 650),
        ("L1", "STRAY", ALL, 7, 650),
    ]


def test_products_and_amounts_are_not_cross_joined_but_codes_and_dates_appear_in_every_row(
    star,
):
    group_cols = ["quarter_seq", "flow_direction", "sku", "signed_amount"]
    result_df = evaluate(
        star,
        ["total_sales", "net_cashflow"],
        group_cols,
        {"quarter_seq": 2, "product_family": "H"},
    )
    assert values(result_df.dropna(subset="net_cashflow")) == [
        (2, "Outflow", ALL, -50, 3000, -50),
        (2, "Outflow", "H1", None, 3000, -50),
    ]


def test_grouping_succeeds_when_member_list_exceeds_size_threshold(star, monkeypatch):
    monkeypatch.setattr(joins, "SHORT_LIST_BYTES", 0)
    result_df = evaluate(star, ["closing_cash"], ["order_id"], {"quarter_seq": 1})
    assert values(result_df) == [("A", 700), ("B", 700), ("STRAY", 700)]


def test_rows_with_unknown_month_are_included_unless_filtered_by_date(star):
    assert values(evaluate(star, ["total_sales"], ["year_number"])) == [
        (2024, 4500),
        (None, 7),
    ]
    assert values(evaluate(star, ["total_sales"], where={"year_number": 2024})) == [
        (4500,)
    ]
    assert evaluate(
        star, ["total_sales", "closing_cash"], where={"year_number": 1999}
    ).isEmpty()


def test_inflow_and_outflow_override_flow_direction_filter(star):
    measures = ["cash_inflow", "cash_outflow", "net_cashflow", "closing_cash"]
    assert values(evaluate(star, measures, where={"flow_direction": "Outflow"})) == [
        (900, 250, -250, -250)
    ]


def test_resolves_fact_column_by_qualified_name(star):
    result_df = evaluate(
        star,
        ["net_cashflow"],
        ["fact_cashflow.quarter_seq"],
        {"signed_amount": lambda amount: amount < 0},
    )
    assert result_df.columns == ["fact_cashflow_quarter_seq", "net_cashflow"]
    assert values(result_df) == [(1, -200), (2, -50)]
    assert values(
        evaluate(star, ["total_sales"], where={"on_time_flag": [0, None]})
    ) == [(500,)]


def test_evaluates_custom_measures(star):
    order_count = Term(ORDERS, count_distinct("order_id"), additive=False)
    measures = [
        Measure(
            "sales_per_order", (Term(ORDERS, "sum(net_sales)"), order_count), ratio
        ),
        Measure(
            "orders_to_date",
            (Term(ORDERS, "count(DISTINCT order_id)", Span.TO_DATE, additive=False),),
        ),
    ]
    assert values(
        evaluate(star, measures, ["quarter_seq"], {"quarter_seq": [1, 2]})
    ) == [(1, 1500, 1), (2, 3000, 2)]


@pytest.mark.parametrize(
    ("measure", "by", "complaint"),
    [
        ("sales", "sku", "Unknown measure"),
        ("cogs", "colour", "no column"),
        ("cogs", "shipped_qty", "ambiguous"),
    ],
)
def test_unknown_or_ambiguous_names_raise_descriptive_errors(
    star, measure, by, complaint
):
    with pytest.raises(ValueError, match=complaint):
        evaluate(star, [measure], [by])


def test_dashboards_apply_slicer_filters(spark, star):
    filters = {
        "business_quarter": "Q01",
        "product_name": "Basic",
        "channel_name": "Shops",
        "region_name": "East",
    }
    overview_df = dashboard_overview(spark, star, filters)
    assert values(overview_df, "period_label", "total_sales", "closing_cash") == [
        ("Q01", 500, 700),
        ("Total", 500, 700),
    ]
    sales_by_member = keyed(
        dashboard_product_channel(spark, star, filters), "member_label", "total_sales"
    )
    assert sales_by_member == dict.fromkeys(
        ["Total", "Basic", "L1", "Shops", "East"], 500
    )
    inventory_df = dashboard_supply_cash(spark, star, filters).where(
        "measure = 'ending_inventory'"
    )
    assert keyed(inventory_df, "member_label", "measure_value") == {
        "Total": 30,
        "Basic": 30,
    }


def test_drillthrough_is_sorted_and_duplicates_share_a_rank(spark, make_star):
    unshipped_fields = {"shipped_date": None}
    orders = [
        make_order("B", **unshipped_fields),
        make_order("B", **unshipped_fields),
        make_order("A", net_sales=None, **unshipped_fields),
        make_order("C", net_sales=2000, **unshipped_fields),
    ]
    result_df = order_drillthrough(
        spark,
        make_star(fact_sales_order=[*orders, make_order("FINE")]),
        {"region_tier": "Core"},
    )
    assert [row[:2] for row in result_df.collect()] == [
        (1, "C"),
        (2, "B"),
        (2, "B"),
        (4, "A"),
    ]
