import random
import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest

from starledger import Star
from starledger.llm.flow import STEPS_PER_PASS, solve_min_cost_flow
from starledger.llm.mixing import MixPlan
from starledger.llm.queries import source_mix
from starledger.llm.quotas import compute_pattern_flows, allocate_targets
from tests.llm.corpus import load_sample_rows, with_conflicting_columns, words
from tests.support import get_data_folder, create_df, keyed, values


def cost(supplied: int, size: int) -> int:
    """Return the total cost of the supplied words, each priced at the first step in which it is available."""
    return sum(-(-word * STEPS_PER_PASS // size) for word in range(1, supplied + 1))


@pytest.mark.parametrize("total, last", [(100, 45), (1000, 300)])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, total, last):
    rows = [("a", 5, 10), ("b", 2, 45), (None, 1, 300), ("unweighted", 0, 9)]
    targets_df = allocate_targets(
        create_df(spark, "source string, weight double, cap long", rows), total
    )
    assert keyed(targets_df, "source", "target") == {
        "a": 10,
        "b": 45,
        None: last,
        "unweighted": 0,
    }


def test_only_overlapping_sources_are_solved_together(spark, monkeypatch):
    # Each of 200 sites has three overlapping patterns, and its first source needs all the shared words.
    rows = [
        ([f"{site}{suffix}" for suffix in suffixes], 10)
        for site in range(100, 300)
        for suffixes in ("a", "ab", "b")
    ]
    patterns = create_df(spark, "pattern array<string>, pattern_size long", rows)
    monkeypatch.setattr("starledger.llm.quotas.MAX_NETWORK_PATTERNS", 3)
    flows = (
        compute_pattern_flows(patterns, [2, 1], share=1, max_passes=3)
        .select("pattern", "quotas.words")
        .collect()
    )
    assert sorted(map(tuple, flows)) == [
        (pattern, [10, 0][: len(pattern)]) for pattern, _ in rows
    ]
    monkeypatch.setattr("starledger.llm.quotas.MAX_NETWORK_PATTERNS", 2)
    with pytest.raises(ValueError, match="overlap"):
        compute_pattern_flows(patterns, [2, 1], share=1, max_passes=3)


@pytest.mark.parametrize("seed", range(12))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        tuple(pattern): rng.randint(1, 3)
        for pattern in rng.sample(["a", "b", "c", "ab", "bc", "ac"], 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def objective(flows: tuple) -> tuple:
        supplied, received = Counter(), Counter()
        for (pattern, source), flow in zip(arcs, flows):
            supplied[pattern] += flow
            received[source] += flow
        is_feasible = received <= Counter(quotas) and all(
            supplied[name] <= 2 * size for name, size in sizes.items()
        )
        return (
            is_feasible,
            sum(flows),
            -sum(cost(supplied[name], size) for name, size in sizes.items()),
        )

    solution = solve_min_cost_flow(sizes, quotas, max_passes=2)
    actual = tuple(solution[source].get(pattern, 0) for pattern, source in arcs)
    assert objective(actual) == max(map(objective, product(range(5), repeat=len(arcs))))


def test_assigns_shared_documents_to_avoid_oversampling(spark, as_on_a_cluster):
    memberships = [["web"]] * 60 + [["web", "books", "web"]] * 30 + [["books"]] * 10
    rows = [
        (doc_id, "word " * 10, sources) for doc_id, sources in enumerate(memberships)
    ]
    docs = create_df(spark, "doc_id long, text string, sources array<string>", rows)
    assignments = keyed(
        MixPlan(docs, {"web": 6, "books": 4}, source="sources").decisions(),
        "doc_id",
        "drawn_for",
    )
    assert assignments == {
        doc_id: ["web" if doc_id < 60 else "books"] for doc_id in range(100)
    }


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs = create_df(
        spark,
        "doc_id long, text string, source string",
        [(doc_id, "a b", "s") for doc_id in range(60)],
    )
    samples = [
        values(MixPlan(df, [1], share=0.5, seed=seed).documents(), "doc_id")
        for df, seed in [(docs, 1), (docs.repartition(7), 1), (docs, 2)]
    ]
    assert samples[0] == samples[1] != samples[2] and len(set(samples[2])) == 30


def test_null_sources_sort_last_and_edge_case_rows_get_decisions(spark):
    rows = [
        (1, "a", "Z"),
        (1, "a", "Z"),
        (2, "b " * 14, "a"),
        (None, "c " * 14, None),
        (4, None, "a"),
        (5, " ", "é"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )
    mix = MixPlan(docs, [5, 2, 1, 1])
    decisions = mix.decisions().selectExpr(
        "doc_id", "size", "copies", "quotas[0].target"
    )
    expected = [
        (1, 1, 3, 6),
        (1, 1, 3, 6),
        (2, 14, 1, 16),
        (4, 0, 0, 16),
        (5, 0, 0, 0),
        (None, 14, 1, 8),
    ]
    assert values(decisions) == expected
    assert mix.documents().columns == docs.columns and values(
        mix.documents(), "doc_id"
    ) == [*[1] * 6, 2, None]


def test_query_does_not_shuffle_document_text(spark, as_on_a_cluster, capsys):
    source_mix(spark, get_data_folder("sf0.001")).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        re.search(r"\b(text|doc)#", columns) for columns in exchange_inputs
    )


def reference_mixing_targets(rows: list[dict]) -> dict[str | None, Fraction]:
    """Allocate words by weight, repeatedly capping sources that exceed their limit and redistributing the rest."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(words(row["text"]))
    weights, capped = (
        dict(
            zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
        ),
        {},
    )
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        words_per_weight = Fraction(
            sizes.total() - sum(capped.values()), sum(uncapped.values())
        )
        over_cap = {
            name: 3 * sizes[name]
            for name, weight in uncapped.items()
            if weight * words_per_weight > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {
                name: weight * words_per_weight for name, weight in uncapped.items()
            }
        capped |= over_cap


def test_long_text_is_not_truncated_and_empty_input_returns_no_rows(spark):
    texts = [
        ("long", "word " * 300_000),
        ("small", "a b"),
        *[(None, "c " * 1000)] * 400,
    ]
    rows = [
        {"doc_id": doc_id, "source": source, "text": text}
        for doc_id, (source, text) in enumerate(texts)
    ]
    docs = create_df(spark, "doc_id long, text string, source string", rows)
    actual = keyed(source_mix(spark, Star(spark, documents=docs)), "doc_id")
    assert {row.source: row.target for row in actual.values()} == pytest.approx(
        reference_mixing_targets(rows)
    )
    assert (actual[0].taken, actual[1].taken) == (600_000, 6)
    assert source_mix(spark, Star(spark, documents=docs.limit(0))).isEmpty()


def test_sample_sources_are_within_one_percent_of_target(spark):
    actual = source_mix(spark, get_data_folder("sf0.01")).collect()
    assert {row.doc_id: row.size for row in actual} == {
        row["doc_id"]: len(words(row["text"])) for row in load_sample_rows("documents")
    }
    assert all(row.taken <= 3 * row.size for row in actual)
    targets = {(row.source, row.source_size): row.target for row in actual}
    assert {row.source: row.target for row in actual} == pytest.approx(
        reference_mixing_targets(load_sample_rows("documents"))
    )
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in actual))
    for (source, size), target in targets.items():
        assert sum(row.size for row in actual if row.source == source) == size
        assert sum(
            row.taken for row in actual if row.source == source
        ) == pytest.approx(target, rel=0.01)
