from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from starledger import Star
from starledger.model import CALENDAR, TABLES
from starledger.operators.calendar import build_calendar
from tests.support import create_df, session_settings, start_session

DIMENSIONS = {
    "dim_product": [
        (1, "L1", "Basic", "L", "starter", 100, 60, 202401),
        (2, "L2", "Plus", "L", "everyday", 200, 120, 202401),
        (3, "H1", "Pro", "H", "flagship", 400, 250, 202404),
    ],
    "dim_channel": [
        (1, "Web", "Direct", 1),
        (2, "Shops", "Retail", "0.97"),
        (3, "Dealers", "Distributor", "0.75"),
    ],
    "dim_region": [(1, "East", "Core"), (2, "西部", "Frontier")],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def make_star(spark) -> Callable[..., Star]:
    """Return a factory for a 2024 `Star` with three products. Pass tables as lists of rows; facts default to empty."""
    calendar_rows = [
        tuple(month)
        for month in build_calendar(spark, datetime.date(2024, 1, 1), 12).collect()
    ]

    def create_dfs(tables: dict) -> dict:
        return {
            name: create_df(spark, TABLES[name], rows) for name, rows in tables.items()
        }

    base_star = Star(
        spark,
        **create_dfs(
            {**dict.fromkeys(TABLES, ()), **DIMENSIONS, CALENDAR.name: calendar_rows}
        ),
    )
    return lambda **tables: base_star.replace(**create_dfs(tables))


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small inputs use the same plans as large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
