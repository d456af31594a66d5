"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_folder, create_df

# The sixth entry contains Unicode-only whitespace and letters with unusual case mappings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 + 34",
    "a\xa0b\x1cc\x85 \x00 İ ǅ ß 😀",
    "漢字かな" * 40,
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score lang_pred fingerprint component_id size copies removed n_removed token_ids host part parts member bucket"
    " version key start digest pattern rows kept doc found plan words is_cut n_turns cells Label _salt"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu ne or sa ti vu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "a.dotted name"]}
    )


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return (
        ds.dataset(f"{get_data_folder(scale)}/{table}.parquet").to_table().to_pylist()
    )
