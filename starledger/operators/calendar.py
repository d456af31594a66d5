"""Gapless monthly date dimensions, with business quarters counted from the calendar's first month."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from starledger.functions.numbers import ColumnOrName
from starledger.functions.periods import (
    MONTHS_PER_QUARTER,
    month_index,
    month_key,
    business_quarter,
)
from starledger.operators.joins import join_totals_to_spine


def build_calendar(spark: SparkSession, start: datetime.date, months: int) -> DataFrame:
    """Build the date dimension for the given number of months, beginning with the month of `start`."""
    return _build_month_attributes(
        spark.range(months).select(col("id").alias("offset")), start
    )


def build_covering_calendar(
    df: DataFrame, date_col: str, start: datetime.date, count_as: str
) -> DataFrame:
    """Build the date dimension from the month of `start` through the latest `date_col`, with a row count per month."""
    start_key = month_key(lit(start))
    counts_df = df.groupBy(month_key(date_col).alias("date_key")).agg(
        count("*").alias(count_as)
    )
    last_offset = month_index(month_key(F.max(date_col))) - month_index(start_key)
    offsets_df = (
        df.agg(last_offset.alias("last_offset"))
        .where(col("last_offset") >= 0)
        .select(explode(sequence(lit(0), "last_offset")).alias("offset"))
    )
    return join_totals_to_spine(
        _build_month_attributes(offsets_df, start), ["date_key"], counts_df
    )


def explode_by_month(
    df: DataFrame, calendar: DataFrame, start_key: ColumnOrName, end_key: ColumnOrName
) -> DataFrame:
    """Explode each row into one row per calendar month from `start_key` (inclusive) to `end_key` (exclusive).

    Adds `month_key` and `month_end`. A null `end_key` extends the range to the end of the calendar.
    """
    months_df = calendar.select(month_index("date_key").alias("index"))
    min_index, max_index = (
        months_df.agg(F.min("index"), F.max("index")).fillna(-1).first()
    )
    start = greatest(month_index(start_key), lit(min_index))
    end = least(month_index(end_key) - 1, lit(max_index))
    exploded_df = df.withColumn(
        "_index", explode(when(start <= end, sequence(start, end)))
    )
    month_end = expr("last_day(make_date(_index div 12, _index % 12 + 1, 1))")
    return exploded_df.select(
        *df.columns,
        month_key(month_end).alias("month_key"),
        month_end.alias("month_end"),
    )


def _build_month_attributes(offsets_df: DataFrame, start: datetime.date) -> DataFrame:
    first_day = lit(start.replace(day=1))
    offset = col("offset").cast("int")
    month = add_months(first_day, offset)
    quarter = business_quarter(month_key(month), month_key(first_day))
    return offsets_df.select(
        month_key(month).alias("date_key"),
        month.alias("month_start"),
        year(month).alias("year_number"),
        F.month(month).alias("month_number"),
        format_string("%04d-%02d", year(month), F.month(month)).alias("month_label"),
        quarter.alias("quarter_seq"),
        format_string("Q%02d", quarter).alias("business_quarter"),
        format_string("%d-Q%d", year(month), F.quarter(month)).alias("year_quarter"),
        (offset % MONTHS_PER_QUARTER + 1).alias("month_in_quarter"),
    )
