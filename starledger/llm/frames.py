"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    transform,
    xxhash64,
)

from starledger.functions.numbers import ColumnOrName
from starledger.llm.texts import WORD_PATTERN
from starledger.operators.joins import lookup_join
from starledger.session import shuffle_partitions

# Maximum size of a join's hash table per task.
HASH_TABLE_BYTES = 64 << 20


def hint_hash_join_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a shuffled hash join to avoid sorting the texts, unless the per-task size of `df` is too large.

    A hash table cannot spill to disk. Above the size limit Spark uses a sort-merge join, which can.
    """
    fits_in_memory = size_in_bytes <= HASH_TABLE_BYTES * shuffle_partitions(
        df.sparkSession
    )
    return df.hint("shuffle_hash") if fits_in_memory else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Referencing it directly in a lambda re-evaluates it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def tokenize_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Split a text into an array of words. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def salt_groups(
    rows: DataFrame, groups: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Salt each group's rows by a hash of the `by` columns, adding the salt as `part` and the columns of `groups`.

    `groups` has one row for each `key` value to retain, with its number of salt values in `parts`.
    """
    return lookup_join(rows, groups, [key]).withColumn(
        "part", pmod(xxhash64(*by), col("parts"))
    )


def explode_parts() -> Column:
    """Return a column that replicates each row once per part number, from 0 to `parts` - 1."""
    return explode(sequence(lit(0).cast("long"), col("parts") - 1))


def with_doc_columns(
    joined: DataFrame, docs: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of `docs`, aliased as `doc` in `joined`, replacing or adding the given `columns`."""
    names = [
        name for name in docs.columns if name in columns or name.lower() not in columns
    ]
    doc_columns = {name: col(f"doc.`{name.replace('`', '``')}`") for name in names}
    return joined.select(
        *[value.alias(name) for name, value in {**doc_columns, **columns}.items()]
    )
