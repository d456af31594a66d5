"""Tests for the forecasting models. They are evaluated on holdout data, which must not leak into training."""

import datetime
import random

import pytest
from pyspark.sql.functions import expr

from starledger import Star
from starledger.forecasting.cash import cash_forecast_13_weeks
from starledger.forecasting.demand import demand_forecast
from starledger.forecasting.fits import load_vs_on_time_fit, price_response_fit
from starledger.forecasting.late_orders import late_order_model, score_orders
from starledger.model import INVENTORY, LEDGER, ORDERS
from starledger.operators.calendar import build_calendar
from tests.rows import entry, make_order, output, make_inventory_snapshot
from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    read_json_lines,
    keyed,
    values,
)


def total_absolute_error(rows, forecast_col: str, actual_col: str) -> float:
    return sum(
        abs(row[forecast_col] - float(row[actual_col]))
        for row in rows
        if row[actual_col] is not None
    )


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_demand_forecast_beats_naive_baseline(spark, tmp_path, scale, limit):
    forecast_df = demand_forecast(spark, get_data_folder(scale), tmp_path)
    rows = forecast_df.collect()
    expected = connect_duckdb(get_data_folder(scale)).sql(
        """WITH history AS (SELECT DISTINCT month_key, product_key, demand_qty
                            FROM fact_inventory JOIN dim_product USING (product_key) WHERE demand_qty >= 0)
           SELECT product_key, month_key, naive, demand_qty
           FROM (SELECT product_key, demand_qty AS naive, unnest([202508, 202509, 202510]) AS month_key
                 FROM history WHERE history.month_key = 202507)
           LEFT JOIN history USING (product_key, month_key)"""
    )
    assert_same_rows(forecast_df.drop("forecast_qty").collect(), expected.fetchall())
    assert all(row.forecast_qty >= 0 for row in rows)
    error_ratio = total_absolute_error(
        rows, "forecast_qty", "actual_qty"
    ) / total_absolute_error(rows, "naive_qty", "actual_qty")
    assert error_ratio <= limit
    assert read_json_lines(tmp_path / "errors.json")[0]["error_ratio"] == pytest.approx(
        error_ratio
    )


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 1.25), ("sf0.1", 0.95)])
def test_cash_forecast_error_relative_to_previous_quarter_mean_baseline(
    spark, scale, limit
):
    forecast_df = cash_forecast_13_weeks(spark, get_data_folder(scale))
    expected = connect_duckdb(get_data_folder(scale)).sql(
        """WITH entries AS (SELECT DISTINCT *, floor((transaction_date - DATE '2025-08-02') / 7) AS week
                            FROM fact_cashflow WHERE signed_amount IS NOT NULL AND flow_category NOT LIKE 'treasury%')
           SELECT flow_category, ahead + 1, DATE '2025-08-02' + 7 * ahead::INT,
                  coalesce(sum(signed_amount) FILTER (week BETWEEN -13 AND -1), 0) / 13,
                  coalesce(sum(signed_amount) FILTER (week = ahead), 0)
           FROM entries, range(13) weeks(ahead) GROUP BY flow_category, ahead HAVING min(week) < 0"""
    )
    assert_same_rows(forecast_df.drop("forecast_flow").collect(), expected.fetchall())
    rows = forecast_df.collect()
    assert total_absolute_error(
        rows, "forecast_flow", "actual_flow"
    ) <= limit * total_absolute_error(rows, "baseline_flow", "actual_flow")


def test_forecasts_are_independent_of_holdout_data_and_row_order(spark):
    star = Star(spark, get_data_folder("sf0.001"))
    perturbed_demand = expr("if(month_key > 202507, 9999, demand_qty)")
    perturbed_star = star.replace(
        fact_inventory=star[INVENTORY]
        .withColumn("demand_qty", perturbed_demand)
        .repartition(5),
        fact_cashflow=star[LEDGER]
        .where("transaction_date < '2025-08-02'")
        .repartition(5),
    )
    for job, columns in (
        (demand_forecast, ("product_key", "month_key", "forecast_qty")),
        (cash_forecast_13_weeks, ("flow_category", "week_no", "forecast_flow")),
    ):
        assert values(job(spark, star), *columns) == values(
            job(spark, perturbed_star), *columns
        )


def test_demand_forecast_works_with_one_month_of_history(spark, make_star):
    snapshots = [
        make_inventory_snapshot(202409, demand_qty=12),
        make_inventory_snapshot(202409, 2, demand_qty=0),
        make_inventory_snapshot(202408, 3),
    ]
    forecast_df = demand_forecast(spark, make_star(fact_inventory=snapshots))
    assert (
        values(forecast_df, "product_key", "forecast_qty")
        == [(1, pytest.approx(12))] * 3 + [(2, 0)] * 3
    )


def test_demand_forecast_is_robust_to_single_outlier(spark, make_star):
    snapshots = [
        make_inventory_snapshot(202400 + month, demand_qty=10**15 if month == 8 else 12)
        for month in range(1, 10)
    ]
    assert (
        values(
            demand_forecast(spark, make_star(fact_inventory=snapshots)), "forecast_qty"
        )
        == [12] * 3
    )


@pytest.mark.parametrize(
    ("before", "after", "noise"), [(10, 50, 0), (50, 10, 0), (100, 500, 0.2)]
)
def test_demand_forecast_tracks_level_shift_including_product_launched_later(
    spark, make_star, before, after, noise
):
    calendar_df = build_calendar(spark, datetime.date(2021, 1, 1), 42)
    rng = random.Random(1)
    snapshots = [
        make_inventory_snapshot(
            month, product, demand_qty=round(level * rng.uniform(1 - noise, 1 + noise))
        )
        for month, level in zip(
            values(calendar_df, "date_key"), [before] * 30 + [after] * 12
        )
        for product in range(120 + (month >= 202311))
    ]
    star = make_star(
        fact_inventory=snapshots,
        dim_product=[{"product_key": product} for product in range(121)],
    )
    rows = demand_forecast(spark, star.replace(dim_date=calendar_df)).collect()
    assert [row.forecast_qty for row in rows] == pytest.approx([after] * 363, rel=noise)
    assert total_absolute_error(
        rows, "forecast_qty", "actual_qty"
    ) <= 0.9 * total_absolute_error(rows, "naive_qty", "actual_qty")


@pytest.mark.parametrize(("before", "after"), [(1000, 5000), (-5000, -1000)])
def test_cash_forecast_tracks_level_shift_with_seven_years_of_history(
    spark, make_star, before, after
):
    days = [
        datetime.date(2024, 12, 31) - datetime.timedelta(weeks=weeks_ago)
        for weeks_ago in range(7 * 52)
    ]
    ledger = [
        entry(
            str(day), signed=after if day.year == 2024 else before, transaction_date=day
        )
        for day in days
    ]
    assert (
        values(
            cash_forecast_13_weeks(spark, make_star(fact_cashflow=ledger)),
            "forecast_flow",
        )
        == [after] * 13
    )


def test_projected_balance_includes_treasury_flows_and_flags_weeks_below_floor(
    spark, make_star, tmp_path
):
    ledger = [
        entry("FUNDING", signed=400_000, flow_category="treasury_funding"),
        entry(signed=-10_000, transaction_date="2024-10-01"),
    ]
    cash_forecast_13_weeks(spark, make_star(fact_cashflow=ledger), tmp_path)
    balance_by_week = keyed(
        Star(spark, tmp_path).as_stored("projected_balance"),
        "week_no",
        "projected_cash",
        "below_floor",
    )
    assert (balance_by_week[8], balance_by_week[10]) == (
        (pytest.approx(310_000), False),
        (pytest.approx(290_000), True),
    )


def test_late_orders_score_higher_than_on_time_orders_using_only_order_entry_features(
    spark, tmp_path
):
    star = Star(spark, get_data_folder("sf0.01"))
    scores_df = late_order_model(spark, star, tmp_path)
    rows = scores_df.collect()
    labeled_orders = (
        connect_duckdb(star.folder)
        .sql("""SELECT order_id, quarter_seq, 1 - on_time_flag
           FROM (FROM (SELECT DISTINCT * FROM fact_sales_order) QUALIFY count(*) OVER (PARTITION BY order_id) = 1)
           JOIN dim_date ON order_date_key = date_key WHERE on_time_flag IN (0, 1)""")
        .fetchall()
    )
    assert_same_rows(
        [row[:3] for row in rows], [row for row in labeled_orders if row[1] > 12]
    )

    late_scores, on_time_scores = (
        [row.late_probability for row in rows if row.is_late == label]
        for label in (1, 0)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in late_scores for b in on_time_scores)
        / len(late_scores)
        / len(on_time_scores)
    )
    train_labels = [is_late for _, quarter, is_late in labeled_orders if quarter <= 12]
    assert auc >= 0.62
    assert sum(late_scores + on_time_scores) / len(rows) == pytest.approx(
        sum(train_labels) / len(train_labels), abs=0.05
    )
    assert read_json_lines(tmp_path / "quality.json")[0]["auc"] == pytest.approx(
        auc, abs=0.001
    )

    order_entry_df = star[ORDERS].select(
        "order_id",
        "order_date",
        "promised_date",
        "ordered_qty",
        *ORDERS.dimensions.values(),
    )
    scorecard_df = Star(spark, tmp_path).as_stored("scorecard")
    rescored_df = score_orders(
        scorecard_df,
        star,
        order_entry_df.distinct().join(scores_df, "order_id", "left_semi"),
    )
    assert values(rescored_df, "order_id", "late_probability") == values(
        scores_df, "order_id", "late_probability"
    )
    assert values(
        late_order_model(
            spark, star.replace(fact_sales_order=star[ORDERS].repartition(3))
        )
    ) == values(scores_df)


def test_orders_are_scored_without_training_data_or_features(spark, make_star):
    star = make_star(
        fact_sales_order=[
            {"order_id": "BARE", "order_date_key": 202412, "on_time_flag": 0}
        ]
    )
    assert values(late_order_model(spark, star)) == [("BARE", 4, 1, 0.5)]


def test_linear_fits_return_null_for_undefined_statistics_on_zero_variance(
    spark, make_star
):
    star = make_star(
        fact_production=[
            output(good=50),
            output(product=2, good=100),
            output(product=3),
            output(202402, 3),
        ],
        fact_sales_order=[
            make_order(),
            make_order(product_key=2),
            make_order(product_key=3),
            make_order(month=202402, product_key=3, on_time_flag=0),
        ],
    )
    load_fits = keyed(
        load_vs_on_time_fit(spark, star),
        "product_family",
        "slope",
        "intercept",
        "correlation",
    )
    assert load_fits == {"L": (0, 1, None), "H": (None, None, None)}
    price_fits = keyed(
        price_response_fit(spark, star), "product_family", "elasticity", "r_squared"
    )
    assert price_fits == {"L": (0, None), "H": (None, None)}
