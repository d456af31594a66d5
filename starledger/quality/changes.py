"""Change detection between two snapshots of the star schema, such as the live version and its replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from starledger.model import STAR_TABLES, Table
from starledger.operators.joins import union_by_name
from starledger.quality.outcome import report_failures
from starledger.sources.workspace import stored
from starledger.star import Source, Star


def compare_stars(
    spark: SparkSession,
    source: Source,
    later: Source,
    closed_through: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count, for each table and month, the rows before and after and the keys that `later` adds, removes or changes.

    A key is changed if its row values or row count differ. A key that moves between months counts as removed from the
    old month and added to the new one. Dimensions and rows without a month have a null `month_key`.

    Closed periods must not be restated, so any difference in a month up to and including `closed_through` is a failure.
    """
    before = Star.open(spark, source)
    after = Star.open(spark, later)
    row_hashes = union_by_name(
        _hash_rows(star, table, sign)
        for table in STAR_TABLES
        for star, sign in ((before, -1), (after, 1))
    )
    key_diffs = row_hashes.groupBy("table_name", "month_key", "key").agg(
        count_if(col("sign") < 0).alias("before"),
        count_if(col("sign") > 0).alias("after"),
        F.sum(col("digest").cast("decimal(19,0)") * col("sign")).alias("gap"),
    )
    monthly_diffs = key_diffs.groupBy("table_name", "month_key").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        expr("count_if(before = 0) AS added_keys"),
        expr("count_if(after = 0) AS removed_keys"),
        expr("count_if(before > 0 AND after > 0 AND gap != 0) AS changed_keys"),
    )
    if closed_through is None:
        return monthly_diffs
    monthly_diffs = stored(monthly_diffs, "changes")
    restated = monthly_diffs.where(col("month_key") <= closed_through).where(
        "added_keys + removed_keys + changed_keys > 0"
    )
    restated_tables = (
        restated.groupBy("table_name").agg(F.count("*"), F.min("month_key")).collect()
    )
    failures = [
        f"{name} differs in {count} closed month(s), from {first_month} on"
        for name, count, first_month in sorted(restated_tables)
    ]
    return report_failures(monthly_diffs, failures, strict)


def _hash_rows(star: Star, table: Table, sign: int) -> DataFrame:
    """Reduce each row to its key and a 64-bit hash to limit shuffle size. JSON makes the hash sensitive to null position."""
    return star[table].select(
        lit(table.name).alias("table_name"),
        (col(table.month) if table.month else lit(None))
        .cast("long")
        .alias("month_key"),
        to_json(array(*[col(name).cast("string") for name in table.key])).alias("key"),
        xxhash64(to_json(struct(*table.columns))).alias("digest"),
        lit(sign).alias("sign"),
    )
