"""Test the range-partitioned operators against Spark window functions on data skewed to one group and one value."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, rank, row_number, spark_partition_id

from starledger.functions.numbers import or_zero
from starledger.operators import ordering
from starledger.operators.ordering import (
    descending_sort_keys,
    exclusive_running_sum,
    with_row_number,
    with_rank,
    with_running_sums,
)
from tests.support import (
    get_executed_plan,
    count_shuffled_rows,
    session_settings,
    values,
)


@pytest.fixture
def rows(spark, as_on_a_cluster):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield spark.range(1500, numPartitions=7).selectExpr(
            "id",
            "CASE WHEN id % 10 < 6 THEN 5 WHEN id % 10 < 8 THEN id % 50 END AS pool",
            "CASE WHEN id % 7 < 4 THEN 3 WHEN id % 7 < 6 THEN id % 11 - 4 END AS value",
        )


@pytest.mark.parametrize("by", [[], ["pool"]])
def test_running_sums_match_window_functions(rows, by):
    order = [col("value").desc_nulls_last(), "id"]
    window = Window.partitionBy(*by)
    sort_keys = [*descending_sort_keys("value"), "id"]
    result_df = with_running_sums(
        rows,
        by=by,
        order=sort_keys,
        before={"earlier": "value"},
        overall={"total": "value"},
    )
    expected_df = rows.select(
        "*",
        exclusive_running_sum("value", window.orderBy(*order)),
        or_zero(F.sum("value").over(window)),
    )
    assert values(result_df) == values(expected_df)


@pytest.mark.parametrize("by", [[], ["pool"]])
@pytest.mark.parametrize("dense", [False, True])
def test_rank_handles_ties_spanning_multiple_partitions(rows, by, dense):
    window = Window.partitionBy(*by).orderBy(col("value").desc_nulls_last())
    expected_df = rows.select("*", (dense_rank() if dense else rank()).over(window))
    assert values(with_rank(rows, by=by, highest="value", dense=dense)) == values(
        expected_df
    )


def test_skewed_groups_and_ties_are_spread_across_partitions(rows):
    duplicates_df = rows.select("value")
    for result_df in (
        with_row_number(rows, by=["pool"], order=["id"]),
        with_rank(duplicates_df, highest="value"),
    ):
        assert (
            max(values(result_df.groupBy(spark_partition_id()).count(), "count")) < 300
        )


def test_row_number_handles_empty_input(rows):
    assert with_row_number(rows.limit(0), order=["id"]).isEmpty()


@pytest.mark.parametrize(
    "by", [[], ["pool"], ["id"]], ids=["one group", "a hot group", "tiny groups"]
)
def test_shuffles_rows_once_plus_only_boundary_totals(rows, by, monkeypatch):
    materialized_dfs = []
    original_stored = ordering.stored
    monkeypatch.setattr(
        ordering,
        "stored",
        lambda df, name: materialized_dfs.append(df) or original_stored(df, name),
    )
    monkeypatch.delattr(ordering, "checkpointed")
    *boundary_counts, shuffled_row_count = count_shuffled_rows(
        with_running_sums(rows, by=by, order=["id"], before={"earlier": "value"})
    )
    assert shuffled_row_count == 1500 and max(boundary_counts) < 60
    assert [count_shuffled_rows(df) for df in materialized_dfs] == [[]]


def test_partition_assignment_uses_codegen_and_plans_each_binary_search_step_once(rows):
    plan = get_executed_plan(with_row_number(rows, by=["pool"], order=["id"]))
    assert "lambdafunction" not in plan and "from_json" not in plan
    # Binary search over 13 partitions takes four steps, once for the rows and once for the boundary totals.
    assert plan.count("< _key") == 2 * 4


def test_range_boundaries_support_keys_of_any_type(rows):
    keys_df = rows.selectExpr(
        "id",
        "array(string(pool), '表\"') AS names",
        "timestamp_micros(id % 3) AS moment",
        "element_at(array(double('nan'), double('-inf'), 0.1d, NULL), int(id % 4) + 1) AS number",
        "unhex(md5(string(value))) AS digest",
        "decimal(value) / 7 AS share",
    )
    by = ["names", "moment"]
    order = ["number", "digest", "share", "id"]
    expected_df = keys_df.select(
        "id", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    assert values(
        with_row_number(keys_df, by=by, order=order), "id", "position"
    ) == values(expected_df)


def test_small_input_gives_same_results_in_single_partition(spark, rows):
    def collect_results() -> list:
        running_sums_df = with_running_sums(
            rows,
            by=["pool"],
            order=["id"],
            before={"sum": "value"},
            overall={"all": "value"},
        )
        return [
            (df.dtypes, values(df))
            for df in (running_sums_df, with_rank(rows, highest="value"))
        ]

    partitioned_results = collect_results()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        assert collect_results() == partitioned_results
