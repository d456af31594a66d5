"""Check that every job with a reference SQL file matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starledger.cli import discover_commands
from tests.rough_tables import write_dirty_copy
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    get_executed_plan,
    get_reference_sql_path,
)

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in discover_commands().items()
    if get_reference_sql_path(query).exists()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since small jobs spend most of their time in query planning."""
    folder = write_dirty_copy(
        get_data_folder("sf0.001"), tmp_path_factory.mktemp("rough")
    )
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def check_query(name: str) -> None:
        result_df = QUERIES_WITH_REFERENCE_SQL[name](spark, folder)
        assert_matches_sql(
            result_df, get_reference_sql_path(QUERIES_WITH_REFERENCE_SQL[name]), folder
        )
        plan = get_executed_plan(result_df)
        assert not [
            node_type
            for node_type in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
            if node_type in plan
        ]

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_without_cross_joins_or_row_wise_python_udfs(
    comparisons, name
):
    comparisons[name].result()
