"""All texts in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from starledger import Star
from starledger.llm.chunks import (
    MAX_CHUNK_BYTES,
    UNITS,
    ChunkedTexts,
    ChunkSummaryCache,
    find_chunk_boundaries,
)
from starledger.llm.infilling import FimMarkers, fill_in_middle, restore_text
from starledger.llm.queries import infilling_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_data_folder,
    create_df,
    get_executed_plan,
    values,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def generate_random_text(seed: int, length: int) -> str:
    return "".join(random.Random(seed).choices("ab é漢😀\n<>PS ", k=length))


def reference_infill(
    doc_id: int | None, text: str | None, unit: str = "code_point"
) -> tuple:
    """Return the expected unit count, FIM format, prefix length, middle length and output text."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_split_hash, second_split_hash, sampling_hash, format_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sampling_hash % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(
        [first_split_hash % (len(units) + 1), second_split_hash % (len(units) + 1)]
    )
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if format_hash % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def reference_digests(doc_id: int | None, text: str | None) -> tuple:
    *metadata, output = reference_infill(doc_id, text)
    return (
        doc_id,
        *metadata,
        *(hashlib.sha256(value.encode()).hexdigest() for value in (output, text or "")),
    )


def test_infilling_digests_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<M>b",
        "<P",
        "S>",
        "<",
        generate_text(1, 200_000),
        *(generate_random_text(seed, seed) for seed in range(150)),
    ]
    rows = [
        *enumerate(texts),
        *[(3, "repeated")] * 2,
        (None, "no id"),
        (-(2**63), "least id"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows)
    ).selectExpr("*", "1 AS n", "2 AS form")
    result_df = infilling_digests(spark, Star(spark, documents=docs_df))
    assert_same_rows(result_df.collect(), [reference_digests(*row) for row in rows])
    assert set(values(result_df, "form")) == {
        "plain",
        "psm",
        "spm",
    } and "Exchange" not in get_executed_plan(result_df)
    assert infilling_digests(
        spark, Star(spark, documents=documents(spark, []))
    ).isEmpty()


def test_infilling_digests_match_reference_on_sample_documents(spark):
    expected = [
        reference_digests(row["doc_id"], row["text"])
        for row in load_sample_rows("documents")
    ]
    assert_same_rows(
        infilling_digests(spark, get_data_folder("sf0.01")).collect(), expected
    )


@pytest.mark.parametrize("unit", ["word", "line"])
def test_splits_on_word_or_line_boundaries_and_preserves_other_columns(spark, unit):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(seed, 40 * seed).replace(">", "") for seed in range(60)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS others", "2 AS draws", "3 AS FORM"
    )
    result_df = fill_in_middle(docs_df, unit)
    actual = values(
        result_df, "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "text"
    )
    assert actual == [
        (doc_id, *reference_infill(doc_id, text, unit))
        for doc_id, text in enumerate(texts)
    ]
    assert set(values(result_df, "others", "draws", "`a.dotted name`")) == {
        (1, 2, "theirs")
    }


def test_custom_markers_round_trip_and_ambiguous_markers_are_rejected(spark):
    texts = [generate_random_text(seed, 30) for seed in range(40)]
    markers = FimMarkers("<|pre|>", "<|suf|>", "<|mid|>")
    result_df = fill_in_middle(
        documents(spark, texts), percent=100, suffix_first_percent=50, markers=markers
    )
    assert values(
        result_df.select("doc_id", restore_text("text", "form", markers))
    ) == list(enumerate(texts))
    assert "plain" not in values(result_df, "form")
    for ambiguous_markers in (FimMarkers("@@"), FimMarkers("<S>"), FimMarkers("")):
        with pytest.raises(ValueError, match="marker"):
            fill_in_middle(documents(spark, texts), markers=ambiguous_markers)


@pytest.mark.parametrize("unit", UNITS)
@pytest.mark.parametrize("remembered", [0, 1 << 20])
def test_unit_offsets_are_correct_across_chunk_boundaries(unit, remembered):
    texts = [
        "",
        generate_random_text(1, 3000),
        "",
        " x",
        "😀" * 3000,
        generate_random_text(1, 3000),
        "\n" * 5000,
        "",
    ]
    chunked = ChunkedTexts(
        [text.encode() for text in texts], ChunkSummaryCache(UNITS[unit], remembered)
    )
    for text_index, text in enumerate(texts):
        expected_offsets = np.cumsum(
            [
                0,
                *(
                    len(unit_text.encode())
                    for unit_text in re.findall(UNIT_PATTERNS[unit], text)
                ),
            ]
        ).tolist()
        assert [
            chunked.end_of(text_index, num_units)
            for num_units in range(chunked.units[text_index] + 1)
        ] == expected_offsets


def test_shared_passage_hits_summary_cache_at_any_offset():
    passage = generate_text(1, 4000)
    cache = ChunkSummaryCache(UNITS["code_point"])
    ChunkedTexts([passage.encode()], cache)
    num_chunks = cache.misses
    ChunkedTexts(
        [f"{generate_text(seed, seed)} {passage}".encode() for seed in range(2, 12)],
        cache,
    )
    assert (
        num_chunks > 50
        and cache.hits >= 10 * (num_chunks - 2)
        and cache.misses <= num_chunks + 30
    )


def test_summary_cache_handles_hash_collisions():
    class ConstantHashBytes(bytes):
        def __hash__(self):
            return 0

    cache = ChunkSummaryCache(UNITS["code_point"])
    assert [
        cache.summary(ConstantHashBytes(text.encode())).inner_units
        for text in ("abcd", "aéd", "abcd")
    ] == [3, 2, 3]


def test_chunks_are_size_bounded_and_independent_of_adjacent_texts():
    text = f"{generate_text(1, 60_000)}{'ab' * 20_000}".encode()
    preceding_text = generate_text(2, 333).encode()
    standalone_boundaries = find_chunk_boundaries(text, np.array([0, len(text)]))
    batched_boundaries = find_chunk_boundaries(
        preceding_text + text, np.cumsum([0, len(preceding_text), len(text)])
    ) - len(preceding_text)
    assert (
        standalone_boundaries.tolist()
        == batched_boundaries[batched_boundaries >= 0].tolist()
        and np.diff(standalone_boundaries).max() == MAX_CHUNK_BYTES
    )
