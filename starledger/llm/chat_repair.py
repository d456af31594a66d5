"""Finding the faults in logged conversations, and mending their structure with the cheapest edits.

The search in `edit_search` sees two letters per row, its role's initial and its fault, so the texts stay in the JVM.
A runaway bot or a default id can gather any number of rows. So a long conversation is cut into parts, each part is
searched between all states, and from those costs alone `chat_routes` settles where each part starts and ends. That
gives exactly the edits of one search over all rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from starledger.functions.numbers import clip_negative, or_zero
from starledger.llm.chat_routes import add_single_part_boundaries, add_part_boundaries
from starledger.llm.edit_search import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    EditSearch,
    apply_edits,
)
from starledger.llm.frames import let
from starledger.operators.joins import lookup_join, union_by_name
from starledger.operators.ordering import with_row_number
from starledger.sources.workspace import stored

ROWS_PER_PART = 64
# The search recurses once for each row of a part.
MAX_ROWS_PER_PART = 512
# The figures of a conversation's parts add up to its own.
METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SPACES, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
# The initials of the roles that may follow each other.
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_TURNS_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_EDITS_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "turns": _TURNS_TYPE}
)
_REPORT_BATCH_ROWS = 1000


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """From `conv_id`, `turn`, `role` and `text`: the repaired `turns` as roles and texts, the `audit` and `FIGURES`.

    A conversation comes as `part` 0 and on of its `n_parts`, each from `rows_per_part` rows. A row's fault is the first
    of: `blank`, without a visible character; `duplicate` of an earlier role and text; `truncated`, not ending a
    sentence. The first two must be deleted. `gaps` counts the skipped turn numbers, and `illegal` the neighbours whose
    roles may not follow each other. A role is known by its initial. Of equally cheap audits the ASCII-least is taken.

    Rows go by turn, null first, and on a tie by role and text. A repeated row is a duplicate, and a null role or text
    is one space. Rows without a `conv_id` form one conversation. Texts of any length stay whole, no rows give no rows,
    and other columns are ignored.
    """
    if min(costs.rerole, costs.delete, costs.insert) <= 0 or costs.truncated < 0:
        raise ValueError(
            "Every edit must cost something, and no surcharge may be negative."
        )
    if not 1 <= rows_per_part <= MAX_ROWS_PER_PART:
        raise ValueError(f"A part must have from 1 to {MAX_ROWS_PER_PART} rows.")
    # In a struct, a null id joins like any other.
    rows = turns.select(
        struct("conv_id").alias("chat"), col("turn").cast("long"), "role", "text"
    ).fillna(" ")
    sizes = rows.groupBy("chat").agg(ceil(count("*") / rows_per_part).alias("n_parts"))
    long = stored(sizes.where("n_parts > 1"), "long_conversations")
    (most_parts,) = long.agg(F.max("n_parts")).first()
    if not most_parts:
        return _repair_parts(_collect_single_part(rows), costs)
    whole = _collect_single_part(
        lookup_join(rows, long.select("chat"), ["chat"], "left_anti")
    )
    parts = add_part_boundaries(
        _split_into_parts(lookup_join(rows, long, ["chat"]), rows_per_part),
        costs,
        most_parts,
    )
    return union_by_name([_repair_parts(whole, costs), _repair_parts(parts, costs)])


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each of the `repair_conversations`, with its `FIGURES`, its `audit` and `repaired_sha256`.

    That is the SHA-256 of its turns as lines of `role:text`. No hash of this kind can be split, so the parts of a long
    conversation stream through one task, which never holds their text together.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    parts = repaired.withColumn("text", array_join(lines, "\n")).drop("turns")
    digest = sha2("text", 256).alias("repaired_sha256")
    whole = parts.where("n_parts = 1").select(
        "conv_id", *METRIC_COLUMNS, "audit", digest
    )
    in_order = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole.union(
        in_order.mapInArrow(_aggregate_reports, whole.schema.toNullable())
    )


def _collect_single_part(rows: DataFrame) -> DataFrame:
    gathered = _collect_part_rows(rows.withColumn("was_seen", lit(False)), "chat")
    return add_single_part_boundaries(
        gathered.selectExpr("*", "0L AS part", "1L AS n_parts")
    )


def _split_into_parts(rows: DataFrame, rows_per_part: int) -> DataFrame:
    placed = with_row_number(rows, by=["chat"], order=["turn", "role", "text"])
    placed = stored(
        placed.withColumn("digest", unhex(sha2("text", 256))), "placed_turns"
    )
    content = ["chat", "role", "digest"]
    repeats = placed.groupBy(*content).agg(
        F.min("position").alias("first"), count("*").alias("copies")
    )
    marked = lookup_join(
        placed, repeats.where("copies > 1"), content, "left"
    ).withColumns(
        {
            "was_seen": expr("coalesce(position > first, false)"),
            "part": expr(f"(position - 1) div {rows_per_part}"),
        }
    )
    return stored(
        _collect_part_rows(marked, "chat", "part", "n_parts"), "conversation_parts"
    )


def _collect_part_rows(rows: DataFrame, *part: str) -> DataFrame:
    """Each part's `rows` in order, and their `initials` and `faults` as one letter each."""

    def initial(row: Column) -> Column:
        letter = substring(row["role"], 1, 1)
        return when(letter.isin(*"sua"), letter).otherwise("?")

    def faults(contents: Column) -> Column:
        def fault(row: Column, place: Column) -> Column:
            last = substring(rtrim(row["text"], lit(_SPACES)), -1, 1)
            is_repeat = row["was_seen"] | (
                array_position(contents, contents[place]) <= place
            )
            found = (
                when(last == "", BLANK)
                .when(is_repeat, DUPLICATE)
                .when(~last.isin(*_SENTENCE_ENDS), TRUNCATED)
            )
            return found.otherwise(SOUND)

        return array_join(transform("rows", fault), "")

    in_order = sort_array(
        collect_list(struct("turn", "role", "text", "was_seen"))
    ).alias("rows")
    letters = struct(
        array_join(transform("rows", initial), "").alias("initials"),
        let(arrays_zip("rows.role", "rows.text"), faults).alias("faults"),
    )
    # Coming from a generator, the letters are not inlined into a Python call, which cannot take nested lambdas.
    return (
        rows.repartition(*part)
        .groupBy(*part)
        .agg(in_order)
        .select("*", inline(array(letters)))
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def searched(shapes: pa.Array) -> pa.Array:
        @cache
        def edits(initials: str, faults: str, start: int, goal: int | None) -> tuple:
            cost, audit = EditSearch(initials, faults, costs, goal).cheapest(start)
            return cost, audit, apply_edits(initials, audit, start)

        return pa.array(
            list(map(edits, *(field.to_pylist() for field in shapes.flatten()))),
            _EDITS_TYPE,
        )

    def written(turn: Column) -> Column:
        row = get("rows", turn["row"])
        role = coalesce(turn["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def skipped(row: Column, place: Column) -> Column:
        return clip_negative(
            row["turn"] - coalesce(get("rows", place - 1)["turn"], "turn_before") - 1
        )

    def is_illegal(_: Column, place: Column) -> Column:
        pair = substring(concat("initial_before", "initials"), place + 1, 2)
        return (length(pair) == 2) & ~pair.isin(*_VALID_ROLE_PAIRS)

    search = arrow_udf(
        searched, "cost long, audit string, turns array<struct<row: int, role: string>>"
    )
    faults = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    figures = {
        "gaps": aggregate(
            transform("rows", skipped),
            lit(0).cast("long"),
            lambda total, gap: total + gap,
        ),
        **{
            name: regexp_count("faults", lit(letter)) for name, letter in faults.items()
        },
        "illegal": size(F.filter("rows", is_illegal)),
        "cost": col("edits.cost"),
    }
    return parts.withColumn(
        "edits", search(struct("initials", "faults", "start", "goal"))
    ).select(
        "chat.conv_id",
        "part",
        "n_parts",
        transform("edits.turns", written).alias("turns"),
        "edits.audit",
        *[or_zero(figure).cast("long").alias(name) for name, figure in figures.items()],
    )


def _aggregate_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up parts that come in order."""
    id_types = []

    def parts() -> Iterator[dict]:
        for batch in batches:
            id_types[:] = [batch["conv_id"].type]
            yield from batch.to_pylist()

    def report(conv_id: object, chain: Iterator[dict]) -> dict:
        figures = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for part in chain:
            figures.update({name: part[name] for name in METRIC_COLUMNS})
            audits.append(part["audit"])
            if part["text"]:
                digest.update(separator + part["text"].encode())
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **figures,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    reports = (
        report(*chain) for chain in groupby(parts(), key=lambda part: part["conv_id"])
    )
    while some := list(islice(reports, _REPORT_BATCH_ROWS)):
        batch = pa.RecordBatch.from_pylist(some)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(id_types[0]))
