"""Split CSV lines into cells and strictly parse numbers and dates.

Spark's built-in casts also accept `1e3`, `2025-02` and `1,000`, and round off extra decimal places. To avoid silently
coercing values on load, the text is validated before it is cast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    trim,
    when,
)

_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of cells, preserving quotes. Most lines have no quotes and use a plain split."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_CELL_PATTERN)
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def unquoted(cell: Column) -> Column:
    inner = substring(cell, 2, length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def infer_cell_type(cell: Column) -> Column:
    """Classify a trimmed cell as empty, a plain number, a valid ISO date or other text."""
    trimmed = trim(cell)
    return (
        when(trimmed == "", "empty")
        .when(trimmed.rlike(_NUMBER_PATTERN), "number")
        .when(
            trimmed.rlike(_ISO_DATE_PATTERN) & trimmed.try_cast("date").isNotNull(),
            "date",
        )
        .otherwise("text")
    )


def cast_cell(cell: Column, sql_type: str) -> Column:
    """Cast a cell to `sql_type`, returning null if it is empty or invalid for that type. Strings are not trimmed."""
    if sql_type == "string":
        return nullif(cell, lit(""))
    trimmed = trim(cell)
    if sql_type == "date":
        return when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed).try_cast(sql_type)
    if sql_type == "double":
        return when(trimmed.rlike(_NUMBER_PATTERN), trimmed).try_cast(sql_type)
    scale_match = re.search(r",\s*(\d+)\)", sql_type)
    is_valid = trimmed.rlike(
        rf"^-?[0-9]+(\.(?=[0-9])[0-9]{{0,{scale_match[1] if scale_match else 0}}}0*)?\z"
    )
    return when(
        is_valid, trimmed if scale_match else substring_index(trimmed, ".", 1)
    ).try_cast(sql_type)
