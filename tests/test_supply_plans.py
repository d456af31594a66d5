import random

import pytest

from starledger import Star
from starledger.model import SUPPLY_PLAN
from starledger.operators.stock import roll_forward_inventory
from starledger.plans.rolling import (
    ROLLING_POLICY,
    assign_planning_units,
    rolling_supply_plan,
)
from starledger.plans.supply import (
    StockRule,
    allocate_warehouse_space,
    fifo_allocate,
    net_requirements,
    plan_with_safety_stock,
    ration_capacity,
)
from tests import by_hand
from tests.rows import make_order_message, make_plan_row
from tests.support import get_data_folder, create_df, keyed, values


def reference_rolling_plan(star: Star) -> list[tuple]:
    return sorted(
        by_hand.rolling_plan(
            [
                row.asDict()
                for row in plan_with_safety_stock(star, ROLLING_POLICY).collect()
            ]
        )
    )


def test_unmet_demand_is_not_carried_forward(spark):
    movements_df = create_df(
        spark,
        "product_key int, month_key int, production_receipts_qty bigint, demand_qty bigint",
        [(1, 1, 0, 4), (1, 2, 5, 20), (1, 3, 20, 6), (1, 4, 0, 14)],
    )
    columns = (
        "month_key",
        "beginning_inventory_qty",
        "shipped_qty",
        "stockout_qty",
        "ending_inventory_qty",
    )
    assert values(roll_forward_inventory(movements_df, opening=10), *columns) == [
        (1, 10, 4, 0, 6),
        (2, 6, 11, 9, 0),
        (3, 0, 6, 0, 14),
        (4, 14, 14, 0, 0),
    ]


def test_fifo_allocates_by_order_date_then_id(spark, make_star, as_on_a_cluster):
    star = make_star(
        supply_plan=[make_plan_row(planned_units=12)] * 2,
        order_intake=[
            make_order_message("C", day="2024-01-02", ordered_qty=99),
            make_order_message("C", 2, day="2024-01-02", ordered_qty=5),
            make_order_message("A", ordered_qty=10),
            make_order_message("B", ordered_qty=4),
            make_order_message("NEXT_MONTH", day="2024-02-01"),
            make_order_message("EMPTY", ordered_qty=0),
        ],
    )
    assert keyed(
        fifo_allocate(spark, star), "order_id", "allocated_qty", "order_status"
    ) == {
        "C": (5, "Completed"),
        "A": (7, "Partial"),
        "B": (0, "Backorder"),
        "NEXT_MONTH": (0, "Backorder"),
    }


def test_safety_stock_rules_are_summed_after_product_launch(spark, make_star):
    star = make_star(
        supply_plan=[
            make_plan_row(202404, forecast_qty=315, on_hand_qty=78),
            make_plan_row(202407, forecast_qty=None, on_hand_qty=500),
            make_plan_row(202403, product=3, on_hand_qty=-5),
        ]
    )
    policy = [
        StockRule(65),
        StockRule(20, first_quarter=2),
        StockRule(35, ["L"], first_quarter=2, last_quarter=2),
    ]
    requirements = keyed(
        net_requirements(spark, star, policy), "month_key", "safety_stock", "need_units"
    )
    assert requirements == {202404: (120, 357), 202407: (85, 0), 202403: (0, 50)}


def test_capacity_is_allocated_pro_rata_or_evenly_without_requirements(
    spark, make_star
):
    capacity_pools = {
        202401: (250, [0, 0, 0, 0]),
        202402: (250, [65, 65, 0, 0]),
        202403: (300, [126, 74, 0, 0]),
    }
    plan_rows = [
        make_plan_row(
            month,
            product,
            planned_units=required_units,
            capacity_units=capacity if product == 0 else None,
        )
        for month, (capacity, requirements) in capacity_pools.items()
        for product, required_units in enumerate(requirements)
    ]
    allocations = values(
        ration_capacity(spark, make_star(supply_plan=plan_rows)),
        "month_key",
        "product_key",
        "allocated_units",
    )
    assert [units for *_, units in allocations] == [
        62,
        62,
        62,
        64,
        123,
        123,
        2,
        2,
        187,
        110,
        2,
        1,
    ]


def test_space_allocation_reports_plant_months_without_weights(
    spark, make_star, tmp_path
):
    star = make_star(
        supply_plan=[
            make_plan_row(space_weight=3),
            make_plan_row(product=2),
            make_plan_row(product=3, plant=2, space_weight=-1),
        ]
    )
    allocation_df = allocate_warehouse_space(spark, star, tmp_path)
    assert keyed(allocation_df, "product_key", "allocated_qty") == {
        1: 390,
        2: 130,
        3: None,
    }
    assert values(
        spark.read.parquet(f"{tmp_path}/plant_months_without_weights.parquet")
    ) == [(2, 202401, 1)]


def test_rolling_plan_matches_reference_on_sample_data(spark):
    star = Star(spark, get_data_folder("sf0.01"))
    assert values(rolling_supply_plan(spark, star)) == reference_rolling_plan(star)


@pytest.mark.parametrize(
    "rows_per_task", [1000, 12], ids=["all in tasks", "large plants month by month"]
)
def test_rolling_plan_handles_missing_months_plant_changes_and_large_values(
    spark, make_star, rows_per_task
):
    rng = random.Random(3)
    plants_by_product = {product: [1 + product // 3] * 3 for product in range(9)} | {
        product: [7] * 3 for product in range(9, 20)
    }
    plants_by_product[0] = [1, 2, 1]
    plan_rows = [
        make_plan_row(
            month,
            product,
            plant,
            forecast_qty=rng.choice([None, -5, 0, 40, 41, 300, 10**10]),
            capacity_units=rng.choice([None, 0, 90, 91, 10**10]),
            defect_rate=rng.choice([None, "0.0125", "0.5", "1.5"]),
        )
        for product, plants in plants_by_product.items()
        for month, plant in zip((202403, 202404, 202406), plants)
        if (product, month) not in {(4, 202404), (10, 202404)}
    ]
    product_rows = [
        (key, f"S{key}", "name", "LHX"[key % 3], None, None, None, 202403 + key % 2)
        for key in range(19)
    ]
    star = make_star(
        dim_product=product_rows,
        supply_plan=[*plan_rows, *plan_rows[:5], make_plan_row(202501)],
    )
    assert values(
        rolling_supply_plan(spark, star, rows_per_task=rows_per_task)
    ) == reference_rolling_plan(star)


@pytest.mark.parametrize("rows_per_task", [1000, 0])
def test_defect_units_are_exact_when_multiplication_would_overflow(
    spark, make_star, rows_per_task
):
    plan_rows = [
        make_plan_row(
            forecast_qty=5 * 10**15, capacity_units=4 * 10**15 + 1, defect_rate="0.5"
        )
    ]
    result_df = rolling_supply_plan(
        spark, make_star(supply_plan=plan_rows), rows_per_task=rows_per_task
    )
    assert values(result_df, "good_units", "stockout_qty") == [(2 * 10**15, 3 * 10**15)]


def test_planning_units_group_only_plants_connected_by_shared_products(make_star):
    plants_by_product = {1: (1, 2), 2: (2, 3), 3: (4, 5), 4: (6, 6)}
    plan_rows = [
        make_plan_row(202401 + offset, product, plant)
        for product in plants_by_product
        for offset, plant in enumerate(plants_by_product[product])
    ]
    units_by_plant = keyed(
        assign_planning_units(make_star(supply_plan=plan_rows)[SUPPLY_PLAN]),
        "plant_key",
        "unit",
        "unit_rows",
    )
    assert units_by_plant == {
        1: (1, 4),
        2: (1, 4),
        3: (1, 4),
        4: (4, 2),
        5: (4, 2),
        6: (6, 2),
    }
