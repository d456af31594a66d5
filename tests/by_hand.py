"""Naive pure-Python reference implementations for checking Spark results on small inputs."""

from __future__ import annotations

import csv
import datetime
import math
import re
from collections import defaultdict
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from starledger.model import Table


def round_half_up(value: Fraction, places: int = 0) -> Fraction:
    scale = 10**places
    return Fraction(math.floor(abs(value) * scale + Fraction(1, 2)), scale) * (
        -1 if value < 0 else 1
    )


def apportion(total: int, weights: Mapping) -> dict:
    """Allocate `total` by weight using the largest remainder method, breaking ties by lowest key."""
    quotas = {
        member: Fraction(abs(total) * weights[member]) / sum(weights.values())
        for member in sorted(weights)
    }
    allocations = {member: int(quota) for member, quota in quotas.items()}
    while sum(allocations.values()) < abs(total):
        allocations[
            max(quotas, key=lambda member: quotas[member] - allocations[member])
        ] += 1
    return {
        member: -units if total < 0 else units for member, units in allocations.items()
    }


def rolling_plan(plan_rows: list[dict]) -> list[tuple]:
    """Compute the rolling supply plan from cleaned rows that include safety stock."""
    stock = defaultdict(int)
    capacity_pools = defaultdict(dict)
    result = []
    for row in plan_rows:
        capacity_pools[row["month_key"], row["plant_key"]][row["product_key"]] = row
    for (month, _), rows in sorted(capacity_pools.items()):
        required_qty = {
            key: max(0, row["forecast_qty"] + row["safety_stock"] - stock[key])
            for key, row in rows.items()
        }
        allocations = apportion(
            sum(row["capacity_units"] for row in rows.values()),
            {key: required_qty[key] + 1 for key in rows},
        )
        for key, row in rows.items():
            produced_qty = min(required_qty[key], allocations[key])
            beginning_qty = stock[key]
            good_qty = max(
                0,
                produced_qty
                - int(round_half_up(produced_qty * Fraction(row["defect_rate"]))),
            )
            shipped_qty = min(row["forecast_qty"], beginning_qty + good_qty)
            stock[key] += good_qty - shipped_qty
            lost_qty = row["forecast_qty"] - shipped_qty
            result.append(
                (
                    month,
                    key,
                    beginning_qty,
                    required_qty[key],
                    allocations[key],
                    good_qty,
                    shipped_qty,
                    lost_qty,
                    stock[key],
                )
            )
    return result


def cells(line: str) -> list[str]:
    return next(csv.reader([line.removesuffix("\r")])) or [""]


def infer_cell_type(cell: str) -> str:
    text = cell.strip(" ")
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        try:
            datetime.date.fromisoformat(text)
        except ValueError:
            return "text"
        return "date"
    return (
        "empty"
        if not text
        else "number" if re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII) else "text"
    )


def parse_csv_line(line: str, table: Table) -> tuple | None:
    """Parse a CSV line using the table's schema, returning None if it is malformed."""
    try:
        return tuple(
            _value(*pair)
            for pair in zip(cells(line), table.columns.values(), strict=True)
        )
    except ValueError:
        return None


def _value(cell: str, sql_type: str):
    if sql_type == "string":
        return cell or None
    cell_type = infer_cell_type(cell)
    if cell_type == "empty":
        return None
    if cell_type == sql_type == "date":
        return datetime.date.fromisoformat(cell.strip())
    if cell_type == "number" and sql_type != "date":
        precision, scale = map(int, re.findall(r"\d+", sql_type) or (0, 0))
        limit = {"int": 2**31, "bigint": 2**63}.get(sql_type, 10**precision)
        unscaled_value = Fraction(cell.strip()) * 10**scale
        if unscaled_value.denominator == 1 and abs(unscaled_value) < limit:
            return Decimal(cell)
    raise ValueError(cell)


def components(edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, omitting singletons."""
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if len(component) > 1
    }
