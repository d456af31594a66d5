"""Test measures across groupings and filters against a Python reference that computes each cell from the raw rows."""

from itertools import product
from statistics import mean

import pytest

from starledger import Star
from starledger.measures.evaluation import evaluate
from starledger.measures.selection import Field
from starledger.model import (
    CALENDAR,
    FACTS,
    INVENTORY,
    LEDGER,
    ORDERS,
    PRODUCTION,
    STAR_TABLES,
    TABLES,
    UNMAPPED,
)
from tests.rough_tables import write_dirty_copy
from tests.support import assert_same_rows, get_data_folder

MEASURES = (
    "total_sales",
    "sales_qoq",
    "capacity_units",
    "ending_inventory",
    "inventory_turnover",
    "cash_inflow",
    "closing_cash",
)


class ReferenceMeasureEvaluator:
    """Evaluate measures on collected star schema rows. A filter context maps each table to its row predicates."""

    def __init__(self, star: Star):
        self.star = star
        self.rows = {
            table: [row.asDict() for row in star[table].collect()]
            for table in STAR_TABLES
        }

    def members(self, table, context, ignoring=None) -> list[dict]:
        """Return the table's rows that match the filter context. An empty row is a dimension's unknown member."""
        predicates = [
            predicate
            for column, predicate in context.get(table, [])
            if column != ignoring
        ]
        return [
            row
            for row in self.rows[table] + [{}] * (table not in FACTS)
            if all(predicate(row) for predicate in predicates)
        ]

    def total(self, fact, column, context, months, ignoring=None, **required_values):
        rows = [
            row
            for row in self.members(fact, context, ignoring)
            if required_values.items() <= row.items()
        ]
        for name, foreign_key in fact.dimensions.items():
            dimension = TABLES[name]
            known_keys = {row[dimension.key[0]] for row in self.rows[dimension]}
            selected_members = (
                months if dimension is CALENDAR else self.members(dimension, context)
            )
            selected_keys = {row.get(dimension.key[0]) for row in selected_members}
            rows = [
                row
                for row in rows
                if (row[foreign_key] if row[foreign_key] in known_keys else None)
                in selected_keys
            ]
        amounts = [row[column] for row in rows if row[column] is not None]
        return sum(amounts) if amounts else None

    def measures(self, context) -> tuple:
        months = self.members(CALENDAR, context)
        known_months = sorted(filter(None, months), key=lambda month: month["date_key"])
        last_month = (
            known_months[-1] if known_months else {"date_key": 0, "quarter_seq": 0}
        )
        months_to_date = [
            month
            for month in self.rows[CALENDAR]
            if month["date_key"] <= last_month["date_key"]
        ]
        previous_quarter = [
            month
            for month in self.rows[CALENDAR]
            if month["quarter_seq"] == last_month["quarter_seq"] - 1
        ]
        sales, previous_sales = (
            self.total(ORDERS, "net_sales", context, period)
            for period in (months, previous_quarter)
        )
        cogs = self.total(ORDERS, "cogs", context, months)
        inventory_values = [
            self.total(INVENTORY, "inventory_value", context, [month])
            for month in known_months
        ]
        avg_inventory = mean(
            [value for value in inventory_values if value is not None] or [0]
        )
        return (
            sales,
            (
                float(((sales or 0) - previous_sales) / previous_sales)
                if previous_sales
                else None
            ),
            self.total(PRODUCTION, "capacity_allocated_units", context, months),
            self.total(INVENTORY, "ending_inventory_qty", context, known_months[-1:]),
            float(cogs / avg_inventory) if cogs is not None and avg_inventory else None,
            self.total(
                LEDGER,
                "amount",
                context,
                months,
                ignoring="flow_direction",
                flow_direction="Inflow",
            ),
            self.total(LEDGER, "signed_amount", context, months_to_date),
        )


def label(field: Field, row: dict):
    is_text = (
        field.table.columns[field.column] == "string" and field.table is not CALENDAR
    )
    return (
        UNMAPPED if is_text and row.get(field.column) is None else row.get(field.column)
    )


def build_filter_context(filters: dict, group_values: dict) -> dict:
    context = {}
    for name, allowed in filters.items():
        field = Field.named(name)
        column_filter = (
            field.column,
            lambda row, field=field, allowed=allowed: bool(row)
            and row[field.column] in allowed,
        )
        context.setdefault(field.table, []).append(column_filter)
    for field, value in group_values.items():
        column_filter = (
            field.column,
            lambda row, field=field, value=value: label(field, row) == value,
        )
        context.setdefault(field.table, []).append(column_filter)
    return context


@pytest.fixture(scope="module")
def cells(spark, tmp_path_factory) -> ReferenceMeasureEvaluator:
    return ReferenceMeasureEvaluator(
        Star(
            spark,
            write_dirty_copy(
                get_data_folder("sf0.001"), tmp_path_factory.mktemp("rough")
            ),
        )
    )


@pytest.mark.parametrize(
    ("by", "where"),
    [
        ([], {}),
        (
            ["year_number", "channel_type", "product_family"],
            {"order_status": ["Completed", None]},
        ),
        (
            ["flow_direction", "positioning"],
            {"month_in_quarter": [2], "region_tier": ["Core"]},
        ),
        (
            ["on_time_flag", "inventory_status"],
            {"quarter_seq": [5, 6], "flow_direction": ["Outflow"]},
        ),
    ],
)
def test_measures_match_reference_with_no_missing_groups(cells, by, where):
    fields = [Field.named(name) for name in by]
    actual = evaluate(cells.star, MEASURES, by, where).collect()

    def get_distinct_groups(table):
        rows = filter(None, cells.members(table, build_filter_context(where, {})))
        return {
            tuple(
                (field, label(field, row)) for field in fields if field.table is table
            )
            for row in rows
        }

    combinations = (
        dict(sum(parts, ()))
        for parts in product(
            *map(get_distinct_groups, {field.table for field in fields})
        )
    )
    group_keys = {tuple(group[field] for field in fields) for group in combinations} | {
        row[: len(by)] for row in actual
    }
    expected = [
        (key, cells.measures(build_filter_context(where, dict(zip(fields, key)))))
        for key in group_keys
    ]
    assert_same_rows(
        actual,
        [
            key + measure_values
            for key, measure_values in expected
            if set(measure_values) != {None}
        ],
    )
