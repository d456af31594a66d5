"""Measure definitions. Each measure is a formula over terms; each term aggregates one fact table over a time span."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starledger.functions.numbers import growth, money, ratio
from starledger.model import INVENTORY, LEDGER, ORDERS, PRODUCTION, Table


class Span(Enum):
    """The months that a term covers, relative to the period of the result row."""

    PERIOD = "the period's selected months"
    LAST_MONTH = "only the last of them, as stock doesn't add up over time"
    MONTHLY_MEAN = "each of them on its own, then averaged"
    TO_DATE = "all months up to the last, selected or not"
    PREVIOUS_QUARTER = "the whole quarter before the last one, selected or not"


@dataclass(frozen=True, eq=False)
class Term:
    """An aggregate over one fact table, given as a SQL expression or a Column.

    An `additive` term can be pre-aggregated by month and then summed. Sums and counts are additive; distinct counts
    and medians are not. Filters and groupings on the columns in `ignoring` do not apply to the term.
    """

    fact: Table
    aggregate: Column | str
    span: Span = Span.PERIOD
    additive: bool = True
    ignoring: tuple[str, ...] = ()


@dataclass(frozen=True)
class Measure:
    """A named metric. `formula` receives one Column per term and is optional for single-term measures."""

    name: str
    terms: tuple[Term, ...]
    formula: Callable[..., Column] = lambda value: value


_SALES = Term(ORDERS, "sum(net_sales)")
_PREVIOUS_SALES = Term(ORDERS, "sum(net_sales)", Span.PREVIOUS_QUARTER)
_PROFIT = Term(ORDERS, "sum(gross_profit)")
_COGS = Term(ORDERS, "sum(cogs)")
_ORDERED = Term(ORDERS, "sum(ordered_qty)")
_SHIPPED = Term(ORDERS, "sum(shipped_qty)")
_PRODUCED = Term(
    PRODUCTION,
    "sum(coalesce(actual_good_units + defect_units, actual_good_units, defect_units))",
)
_CAPACITY = Term(PRODUCTION, "sum(capacity_allocated_units)")


def _snapshot_term(aggregate: str) -> Term:
    return Term(INVENTORY, aggregate, Span.LAST_MONTH)


def _cash_flow_term(direction: str) -> Term:
    return Term(
        LEDGER,
        f"sum(amount) FILTER (WHERE flow_direction = '{direction}')",
        ignoring=("flow_direction",),
    )


MEASURES = {
    measure.name: measure
    for measure in (
        Measure("total_sales", (_SALES,), money),
        Measure("gross_profit", (_PROFIT,), money),
        Measure("gross_margin", (_PROFIT, _SALES), ratio),
        Measure("cogs", (_COGS,), money),
        Measure("ordered_units", (_ORDERED,)),
        Measure("shipped_units", (_SHIPPED,)),
        Measure("fill_rate", (_SHIPPED, _ORDERED), ratio),
        Measure(
            "on_time_order_rate",
            (Term(ORDERS, "sum(on_time_flag)"), Term(ORDERS, "count(*)")),
            ratio,
        ),
        Measure(
            "average_delivery_days",
            (Term(ORDERS, "sum(delivery_days)"), Term(ORDERS, "count(delivery_days)")),
            ratio,
        ),
        # Short shipments don't reduce sales, so they inflate the average price.
        Measure("average_selling_price", (_SALES, _SHIPPED), ratio),
        Measure("produced_units", (_PRODUCED,)),
        Measure("capacity_units", (_CAPACITY,)),
        Measure("capacity_utilization", (_PRODUCED, _CAPACITY), ratio),
        Measure("ending_inventory", (_snapshot_term("sum(ending_inventory_qty)"),)),
        Measure("inventory_value", (_snapshot_term("sum(inventory_value)"),), money),
        Measure(
            "days_of_supply",
            (
                _snapshot_term("sum(days_of_supply)"),
                _snapshot_term("count(days_of_supply)"),
            ),
            ratio,
        ),
        Measure("stockout_units", (Term(INVENTORY, "sum(stockout_qty)"),)),
        Measure(
            "inventory_turnover",
            (_COGS, Term(INVENTORY, "sum(inventory_value)", Span.MONTHLY_MEAN)),
            ratio,
        ),
        Measure("cash_inflow", (_cash_flow_term("Inflow"),), money),
        Measure("cash_outflow", (_cash_flow_term("Outflow"),), money),
        Measure("net_cashflow", (Term(LEDGER, "sum(signed_amount)"),), money),
        Measure(
            "closing_cash", (Term(LEDGER, "sum(signed_amount)", Span.TO_DATE),), money
        ),
        # Compares the selected months with one full quarter, so it is only meaningful at quarterly grain.
        Measure("sales_qoq", (_SALES, _PREVIOUS_SALES), growth),
        Measure("previous_sales", (_PREVIOUS_SALES,), money),
        Measure(
            "warehouse_utilization",
            (
                Term(INVENTORY, "sum(ending_inventory_qty)"),
                Term(INVENTORY, "sum(warehouse_capacity_qty)"),
            ),
            ratio,
        ),
    )
}


class MeasureSet:
    """Measures that are evaluated together. Shared terms are deduplicated and computed once."""

    def __init__(self, measures: Iterable[Measure | str]):
        self._measures = [_resolve_measure(measure) for measure in measures]
        self.names = [measure.name for measure in self._measures]
        self.terms = list(
            dict.fromkeys(term for measure in self._measures for term in measure.terms)
        )

    def alias(self, term: Term) -> str:
        return f"_term{self.terms.index(term)}"

    def aggregates(self, terms: Iterable[Term] | None = None) -> list[Column]:
        """Return the expressions that aggregate fact rows into terms."""
        return [
            (
                expr(term.aggregate)
                if isinstance(term.aggregate, str)
                else term.aggregate
            ).alias(self.alias(term))
            for term in terms or self.terms
        ]

    def subtotals(self) -> list[Column]:
        """Return the expressions that roll up terms from a finer grain. Only valid for additive terms."""
        return [F.sum(self.alias(term)).alias(self.alias(term)) for term in self.terms]

    def values(self) -> list[Column]:
        """Return the expressions that compute the measures from the aggregated terms."""
        return [
            measure.formula(*[col(self.alias(term)) for term in measure.terms]).alias(
                measure.name
            )
            for measure in self._measures
        ]


def _resolve_measure(measure: Measure | str) -> Measure:
    if isinstance(measure, Measure):
        return measure
    if measure not in MEASURES:
        raise ValueError(
            f"Unknown measure {measure}; the named ones are {', '.join(MEASURES)}"
        )
    return MEASURES[measure]
