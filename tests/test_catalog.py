"""Tests for catalog publishing. Views must stay queryable throughout a republish."""

import pytest

from starledger.jobs import catalog
from starledger.jobs.catalog import (
    VIEW_TOTAL_COLUMNS,
    catalog_releases,
    compare_releases,
    publish_catalog,
    switch_catalog,
)
from starledger.model import LEDGER, ORDERS
from starledger.quality.outcome import ChecksFailed
from tests.rows import VALID_FACTS, entry, make_order
from tests.support import count_scanned_rows, values


@pytest.fixture(scope="module")
def location(spark, make_star, tmp_path_factory):
    """Publish an initial release to a database that already has a conflicting table, and return its location."""
    folder = tmp_path_factory.mktemp("catalog") / "a b%20c"
    spark.sql("CREATE DATABASE live LOCATION {path}", path=str(folder))
    spark.range(3).write.saveAsTable("live.dim_region")
    publish_catalog(spark, make_star(**VALID_FACTS), "live", folder)
    return folder


def test_conflicting_table_is_renamed_and_keeps_its_rows(spark, location):
    (backup_table,) = [
        row.tableName
        for row in spark.sql("SHOW TABLES IN live").collect()
        if "replaced" in row.tableName
    ]
    assert values(spark.table(f"live.{backup_table}"), "id") == [0, 1, 2]
    assert values(spark.table("live.dim_region"), "region_key") == [1, 2]


@pytest.mark.parametrize(
    ("view", "fact"), [("vw_sales_mix", ORDERS), ("vw_cashflow_analysis", LEDGER)]
)
def test_view_scans_fact_table_once(spark, location, as_on_a_cluster, view, fact):
    assert count_scanned_rows(spark.table(f"live.{view}"), fact) == [2]
    assert count_scanned_rows(
        spark.table(f"live.{view}").where("quarter_seq = 1"), fact
    ) == [2]


def test_views_resolve_throughout_republish_and_failure_rolls_back(
    spark, make_star, location, monkeypatch
):
    original_sql, observed_order_ids = spark.sql, []

    def intercept_sql(statement: str, **kwargs):
        if not statement.startswith("DESCRIBE"):
            reader_session = spark.newSession()
            assert all(
                reader_session.table(f"live.{view}").columns
                for view in VIEW_TOTAL_COLUMNS
            )
            observed_order_ids.append(
                values(reader_session.table(f"live.{ORDERS.name}"), "order_id")
            )
            if statement.startswith("ALTER") and LEDGER.name in statement:
                raise PermissionError
        return original_sql(statement, **kwargs)

    monkeypatch.setattr(spark, "sql", intercept_sql)
    with pytest.raises(PermissionError):
        publish_catalog(
            spark,
            make_star(fact_sales_order=[make_order("NEW")], fact_cashflow=[entry()]),
            "live",
            location,
        )
    assert (
        observed_order_ids[0] == observed_order_ids[-1] == ["SO1", "SO2"]
        and ["NEW"] in observed_order_ids
    )
    assert values(spark.newSession().table("live.vw_sales_mix"), "sku") == ["H1", "L1"]


def test_interrupted_publish_is_detected_and_can_be_completed_or_rolled_back(
    spark, make_star, tmp_path, monkeypatch
):
    def get_live_order_ids() -> list[str]:
        return values(spark.newSession().table(f"halfway.{ORDERS.name}"), "order_id")

    folder = tmp_path / "a b%20c"
    star = make_star(fact_sales_order=[make_order("NEW")])
    initial_totals_df = publish_catalog(
        spark, make_star(**VALID_FACTS), "halfway", folder
    )
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "switch_catalog", lambda *_: None)
        publish_catalog(spark, star, "halfway", folder)
    (old_release, *old_table_counts), (new_release, *new_table_counts) = values(
        catalog_releases(spark, folder, "halfway", strict=True)
    )
    assert (old_table_counts, new_table_counts) == ([8, 8], [8, 0])
    changes_df = compare_releases(spark, folder, old_release, new_release).where(
        f"table_name = '{ORDERS.name}'"
    )
    assert values(
        changes_df.groupBy().sum("added_keys", "removed_keys", "changed_keys")
    ) == [(1, 2, 0)]

    spark.sql(
        f"ALTER TABLE halfway.{LEDGER.name} SET LOCATION {{path}}",
        path=str(folder / new_release / LEDGER.name),
    )
    with pytest.raises(ChecksFailed, match="not all of one release") as exc_info:
        catalog_releases(spark, folder, "halfway", strict=True)
    assert values(exc_info.value.result) == [(old_release, 8, 7), (new_release, 8, 1)]

    switch_catalog(spark, folder, new_release, "halfway")
    assert get_live_order_ids() == ["NEW"]
    assert values(catalog_releases(spark, folder, "halfway", strict=True)) == [
        (old_release, 8, 0),
        (new_release, 8, 8),
    ]
    assert values(switch_catalog(spark, folder, old_release, "halfway")) == values(
        initial_totals_df
    )
    assert get_live_order_ids() == ["SO1", "SO2"]

    (folder / new_release / f"{ORDERS.name}.written").unlink()
    with pytest.raises(FileNotFoundError, match=f"lacks {ORDERS.name}$"):
        switch_catalog(spark, folder, new_release, "halfway")
    assert values(catalog_releases(spark, folder, "halfway", strict=True)) == [
        (old_release, 8, 8),
        (new_release, 7, 0),
    ]
    assert values(
        catalog_releases(spark, folder, "never_published"), "tables_live"
    ) == [0, 0]
