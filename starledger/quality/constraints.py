"""Checks for the constraints that a relational database would enforce but Parquet does not.

Each check counts violations. If `output` is given, it also writes the invalid rows there for remediation, one
output table per table checked. The functions that find those rows can also be called directly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
)

from starledger.concurrency import run_concurrently
from starledger.functions.labels import pass_or_fail
from starledger.functions.numbers import or_zero
from starledger.functions.rules import Rules, breaks, broken_rules
from starledger.model import (
    FACTS,
    INVENTORY,
    LEDGER,
    ORDERS,
    PRODUCTION,
    STAR_TABLES,
    TABLES,
    MAX_TEXT_LENGTHS,
    Table,
)
from starledger.operators.joins import union_by_name
from starledger.operators.profiling import aggregate_to_rows
from starledger.operators.repeats import (
    deduplicate_with_counts,
    find_duplicate_key_rows,
)
from starledger.sources.tables import write_table
from starledger.sources.workspace import output_folder
from starledger.star import Source, Star

ROW_RULES = {
    ORDERS: {
        "ordered_positive": "ordered_qty > 0",
        "shipped_in_range": "shipped_qty BETWEEN 0 AND ordered_qty",
        "sales_positive": "net_sales > 0",
        "cogs_not_negative": "cogs >= 0",
    },
    PRODUCTION: {
        "units_not_negative": "planned_units >= 0 AND actual_good_units >= 0 AND defect_units >= 0"
    },
    LEDGER: {
        "direction_matches_sign": "(flow_direction = 'Inflow' AND signed_amount > 0)"
        " OR (flow_direction = 'Outflow' AND signed_amount < 0)"
    },
}

INVENTORY_BALANCE_DIFF = "beginning_inventory_qty + production_receipts_qty - shipped_qty - ending_inventory_qty"

# Ranges and formulas from the data dictionary. A rule evaluates to null if and only if it cannot be checked.
DICTIONARY_RULES = {
    ORDERS: {
        "margin_range": "CASE WHEN net_sales <> 0 THEN cogs BETWEEN least(0, net_sales) AND greatest(0, net_sales) END",
        "on_time_flag_values": "on_time_flag IN (0, 1)",
        "profit_formula": "gross_profit = net_sales - cogs",
        "discount_formula": "discount_amount = gross_sales - net_sales",
        "delivery_days_formula": "delivery_days = datediff(shipped_date, order_date)",
        "on_time_formula": "on_time_flag = int(shipped_qty = ordered_qty) * int(shipped_date <= promised_date)",
        "full_fill_formula": "full_fill_flag = int(shipped_qty = ordered_qty)",
    },
    PRODUCTION: {"utilization_range": "capacity_utilization BETWEEN 0 AND 1"},
    INVENTORY: {
        "cover_range": "days_of_supply >= 0",
        "stockout_formula": "stockout_qty = if(demand_qty < shipped_qty, 0, demand_qty - shipped_qty)",
    },
}


def check_unique_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check every primary and unique key, distinguishing exact duplicates from keys with conflicting rows."""
    star = Star.open(spark, source)

    def check_key(table: Table, key: Sequence[str]) -> DataFrame:
        grouped = deduplicate_with_counts(star[table]).groupBy(*key)
        row_count = or_zero(F.sum("copies"))
        distinct_keys = count("*")
        conflicting_keys = count_if(col("versions") > 1)
        return grouped.agg(
            F.sum("copies").alias("copies"), count("*").alias("versions")
        ).agg(
            lit(table.name).alias("table_name"),
            lit(",".join(key)).alias("key_name"),
            row_count.alias("row_count"),
            distinct_keys.alias("distinct_keys"),
            (row_count - distinct_keys).alias("surplus_rows"),
            conflicting_keys.alias("conflicting_keys"),
        )

    table_keys = [
        (table, key)
        for table in STAR_TABLES
        for key in (table.key, table.unique)
        if key
    ]
    if output:
        duplicates = {
            f"{table.name}_repeated_{'_'.join(key)}": find_duplicate_key_rows(
                star[table], key
            )
            for table, key in table_keys
        }
        _write_violations(spark, output, duplicates)
    return _with_check_status(
        union_by_name(check_key(table, key) for table, key in table_keys),
        col("surplus_rows"),
    )


def check_required_fields(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limits: Mapping[str, int] = MAX_TEXT_LENGTHS,
) -> DataFrame:
    """Count nulls and length-limit violations in every column of the star schema. All columns are required."""
    star = Star.open(spark, source)
    if output:
        incomplete = {
            f"{table.name}_incomplete": find_incomplete_rows(star[table], limits)
            for table in STAR_TABLES
        }
        _write_violations(spark, output, incomplete)

    def build_count_expr(table: Table, name: str) -> str:
        too_long_count = (
            f"count_if(length({name}) > {limits[name]})" if name in limits else "0L"
        )
        return f"struct('{table.name}', '{name}', count(*) - count({name}), {too_long_count})"

    counts = union_by_name(
        aggregate_to_rows(
            star[table], [build_count_expr(table, name) for name in table.columns]
        )
        for table in STAR_TABLES
    )
    results = counts.toDF("table_name", "column_name", "null_count", "too_long_count")
    return _with_check_status(results, col("null_count") + col("too_long_count"))


def find_incomplete_rows(
    df: DataFrame, limits: Mapping[str, int] = MAX_TEXT_LENGTHS
) -> DataFrame:
    """Return rows with a null or a value over its length limit; `broken_rules` lists the affected columns."""
    rules = {
        name: length(name) <= limits[name] if name in limits else isnotnull(name)
        for name in df.columns
    }
    return find_rule_violations(df, rules)


def check_orphan_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count fact rows with no matching dimension row, per foreign key and overall per fact table (labelled `any`)."""
    star = Star.open(spark, source)
    if output:
        _write_violations(
            spark,
            output,
            {f"{fact.name}_orphans": orphan_rows(star, fact) for fact in FACTS},
        )

    def build_count_expr(fact: Table, label: str, dimensions: Sequence[str]) -> str:
        is_orphan = " OR ".join(f"in_{name} IS NULL" for name in dimensions)
        has_null_key = " OR ".join(
            f"{fact.dimensions[name]} IS NULL" for name in dimensions
        )
        return f"struct('{fact.name}', '{label}', count_if({is_orphan}), count_if({has_null_key}))"

    counts = union_by_name(
        aggregate_to_rows(
            _flag_known_keys(star, fact),
            [
                *[build_count_expr(fact, name, [name]) for name in fact.dimensions],
                build_count_expr(fact, "any", list(fact.dimensions)),
            ],
        )
        for fact in FACTS
    )
    results = counts.toDF("fact_table", "dim_table", "orphan_rows", "null_key_rows")
    return _with_check_status(results, col("orphan_rows"))


def orphan_rows(star: Star, fact: Table) -> DataFrame:
    """Return fact rows with a null or unmatched foreign key; `broken_rules` lists the dimensions with no match."""
    match_flags = {name: col(f"in_{name}") for name in fact.dimensions}
    return find_rule_violations(_flag_known_keys(star, fact), match_flags).select(
        *fact.columns, "broken_rules"
    )


def check_row_rules(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rules: Mapping[Table, Rules] = ROW_RULES,
) -> DataFrame:
    """List the records that violate a row constraint, and write each rule's violation count and status."""
    star = Star.open(spark, source)
    write_table(
        row_rule_summary(spark, star, rules),
        output_folder(spark, "row-rules", output),
        "row_rule_summary",
    )
    violations = union_by_name(
        find_rule_violations(star[table], table_rules).select(
            lit(table.name).alias("table_name"),
            concat_ws("/", *table.key).alias("record_key"),
            explode("broken_rules").alias("rule_name"),
        )
        for table, table_rules in rules.items()
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("row_count"))


def row_rule_summary(
    spark: SparkSession, source: Source, rules: Mapping[Table, Rules] = ROW_RULES
) -> DataFrame:
    """Count the rows that violate each row constraint. A null operand counts as a violation."""
    star = Star.open(spark, source)
    results = union_by_name(
        star[table]
        .agg(
            *[count_if(breaks(rule)).alias(name) for name, rule in table_rules.items()]
        )
        .unpivot(
            [lit(table.name).alias("table_name")],
            list(table_rules),
            "rule_name",
            "breaches",
        )
        for table, table_rules in rules.items()
    )
    return _with_check_status(results, col("breaches"))


def find_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that violate any rule; `broken_rules` lists every rule the row violates."""
    return df.where(reduce(or_, map(breaks, rules.values()))).withColumn(
        "broken_rules", broken_rules(rules)
    )


def check_value_ranges(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check the data dictionary's ranges and formulas, skipping rows where a rule cannot be evaluated."""
    star = Star.open(spark, source)
    if output:
        violations = {
            f"{fact.name}_out_of_range": find_out_of_range_rows(star, fact)
            for fact in DICTIONARY_RULES
        }
        _write_violations(spark, output, violations)
    results = union_by_name(
        aggregate_to_rows(
            star[table],
            [
                f"struct('{name}', count({rule}), count_if(NOT ({rule})))"
                for name, rule in rules.items()
            ],
        )
        for table, rules in DICTIONARY_RULES.items()
    )
    return _with_check_status(
        results.toDF("check_name", "rows_checked", "rows_failed"), col("rows_failed")
    )


def find_out_of_range_rows(star: Star, fact: Table) -> DataFrame:
    """Return fact rows for which any data dictionary rule evaluates to false."""
    return find_rule_violations(
        star[fact],
        {
            name: f"({rule}) IS NOT FALSE"
            for name, rule in DICTIONARY_RULES[fact].items()
        },
    )


def _write_violations(
    spark: SparkSession, output: str, violations: Mapping[str, DataFrame]
) -> None:
    run_concurrently(
        spark,
        [partial(write_table, df, output, name) for name, df in violations.items()],
    )


def _flag_known_keys(star: Star, fact: Table) -> DataFrame:
    return star.mark_known(star[fact], *[TABLES[name] for name in fact.dimensions])


def _with_check_status(results: DataFrame, violation_count: Column) -> DataFrame:
    return results.withColumn("status", pass_or_fail(violation_count == 0))
