"""Named row-level validation rules. A rule is a SQL condition or a Column that must be true for a row to pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, when

Rules = Mapping[str, Column | str]


def breaks(rule: Column | str) -> Column:
    """Return true where the rule evaluates to false or null. The result is never null."""
    return ~(expr(rule) if isinstance(rule, str) else rule).eqNullSafe(True)


def broken_rules(rules: Rules) -> Column:
    """Return an array with the names of all rules that a row fails."""
    return array_compact(
        array(*[when(breaks(rule), name) for name, rule in rules.items()])
    )


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row fails, or null if the row is valid."""
    return coalesce(*[when(breaks(rule), name) for name, rule in rules.items()])
