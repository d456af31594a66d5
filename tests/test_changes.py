"""Tests for diffing two snapshots of the star schema."""

import random
from collections import Counter, defaultdict

import pytest

from starledger.model import ORDERS
from starledger.quality.changes import compare_stars
from starledger.quality.outcome import ChecksFailed
from tests.rows import make_order, make_inventory_snapshot
from tests.support import assert_same_rows, values


def reference_change_counts(before: list[dict], after: list[dict]) -> list[tuple]:
    counters_by_month = defaultdict(lambda: defaultdict(lambda: (Counter(), Counter())))
    for side, rows in enumerate((before, after)):
        for row in rows:
            counters_by_month[row[ORDERS.month]][row["order_id"]][side][
                tuple(row.values())
            ] += 1

    def diff_key(old: Counter, new: Counter) -> tuple:
        return (
            old.total(),
            new.total(),
            not old,
            not new,
            bool(old and new and old != new),
        )

    diffs_by_month = {
        month: zip(*(diff_key(*sides) for sides in counters_by_key.values()))
        for month, counters_by_key in counters_by_month.items()
    }
    return [
        (ORDERS.name, month, *map(sum, columns))
        for month, columns in diffs_by_month.items()
    ]


def test_change_counts_match_reference_with_duplicates_and_nulls(spark, make_star):
    rng = random.Random(1)

    def make_random_order() -> dict:
        ordered_qty, shipped_qty = rng.choice([(5, None), (None, 5)])
        month = rng.choice([202401, 202402, None])
        return make_order(f"SO{rng.randrange(60)}", month) | {
            "ordered_qty": ordered_qty,
            "shipped_qty": shipped_qty,
        }

    before, after = ([make_random_order() for _ in range(200)] for _ in range(2))
    actual = compare_stars(
        spark, make_star(fact_sales_order=before), make_star(fact_sales_order=after)
    ).collect()
    dimension_row_counts = {
        "dim_date": 12,
        "dim_product": 3,
        "dim_channel": 3,
        "dim_region": 2,
    }
    unchanged_dimensions = [
        (name, None, row_count, row_count, 0, 0, 0)
        for name, row_count in dimension_row_counts.items()
    ]
    assert_same_rows(
        actual, reference_change_counts(before, after) + unchanged_dimensions
    )


def test_only_differences_in_closed_months_fail(spark, make_star):
    before = make_star(
        fact_inventory=[
            make_inventory_snapshot(202401),
            make_inventory_snapshot(202402),
        ]
    )
    after = make_star(
        fact_inventory=[
            make_inventory_snapshot(202401),
            make_inventory_snapshot(202402, stockout_qty=77),
            make_inventory_snapshot(202403),
        ]
    )
    compare_stars(spark, before, after, closed_through=202401, strict=True)
    with pytest.raises(
        ChecksFailed, match="fact_inventory differs in 1 closed month.*from 202402 on$"
    ) as exc_info:
        compare_stars(spark, before, after, closed_through=202402, strict=True)
    inventory_changes = values(
        exc_info.value.result.dropna(), "month_key", "added_keys", "changed_keys"
    )
    assert inventory_changes == [(202401, 0, 0), (202402, 0, 1), (202403, 1, 0)]
