"""Test that order lookups by any key return the same rows as a full scan while skipping most of the data."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from starledger import Star, cli
from starledger.jobs import order_lookup
from starledger.jobs.order_lookup import (
    LOOKUP_COLUMNS,
    fast_order_lookup,
    find_orders,
    match_orders,
    refunded_orders,
    select_orders,
    store_orders,
)
from starledger.jobs.warehouse import warehouse_load
from starledger.measures.selection import Selection
from starledger.model import ORDERS
from tests.rows import make_order
from tests.support import create_df, count_scanned_rows, values

ROWS, ROWS_PER_GROUP = 120_000, 1000


@pytest.fixture(scope="module")
def orders(spark) -> DataFrame:
    """Return unsorted synthetic orders. A third share one product; three have rare product, channel and region keys."""

    def build_hashed_key_sql(seed: str, cardinality: int) -> str:
        return f"2 * pmod(xxhash64(id, '{seed}'), {cardinality})"

    is_rare = "id IN (7, 60007, 110007)"
    key_exprs = {
        "order_id": "md5(string(id))",
        "order_date_key": "if(id = 8, 202412, 202401 + id % 2)",
        "product_key": f"CASE WHEN {is_rare} THEN 3 WHEN id % 3 = 0 THEN 500 ELSE {build_hashed_key_sql('product', 1000)} END",
        "channel_key": f"if({is_rare}, 9, {build_hashed_key_sql('channel', 18)})",
        "region_key": f"if({is_rare}, 31, {build_hashed_key_sql('region', 30)})",
    }
    columns = {
        name: expr(key_exprs[name]) if name in key_exprs else lit(value)
        for name, value in make_order().items()
    }
    return spark.range(ROWS).select(
        *[
            column.cast(ORDERS.columns[name]).alias(name)
            for name, column in columns.items()
        ]
    )


@pytest.fixture(scope="module")
def store(spark, orders, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("orders"))
    store_orders(spark, Star(spark, fact_sales_order=orders), store_dir, ROWS_PER_GROUP)
    return store_dir


@pytest.mark.parametrize("column", LOOKUP_COLUMNS)
def test_rare_value_lookup_scans_few_row_groups(spark, orders, store, column):
    rare_value = orders.where(
        "order_date_key = 202412" if column == ORDERS.month else "product_key = 3"
    ).first()[column]
    result_df = find_orders(spark, store, column, rare_value)
    assert sum(count_scanned_rows(result_df, ORDERS)) <= 4 * ROWS_PER_GROUP
    assert values(result_df) == values(orders.where(col(column) == rare_value))


@pytest.mark.parametrize(
    ("column", "value"),
    [("product_key", 1200), ("channel_key", 10), ("region_key", 40)],
)
def test_common_value_lookup_skips_most_rows(spark, orders, store, column, value):
    result_df = find_orders(spark, store, column, value).select("order_id")
    assert sum(count_scanned_rows(result_df, ORDERS)) < ROWS / 3
    assert values(result_df) == values(
        orders.where(col(column) == value).select("order_id")
    )


def test_multi_column_lookup_prunes_on_all_filters(spark, orders, store):
    filters = {
        "product_key": [3, 5, None, "x"],
        "region_key": (31, 40),
        ORDERS.month: 202402,
    }
    result_df = select_orders(spark, store, filters)
    assert sum(count_scanned_rows(result_df, ORDERS)) <= 4 * ROWS_PER_GROUP
    assert values(result_df) == values(orders.where("product_key = 3"))
    for filters in (
        {"product_key": 3, ORDERS.month: [202401, 202412]},
        {"channel_key": []},
    ):
        assert select_orders(spark, store, filters).inputFiles() == []


def test_small_key_table_skips_row_groups_and_matches_on_composite_key(
    spark, orders, store
):
    keys_df = create_df(
        spark,
        "product_key int, region_key string",
        [(3, "31"), (3, "31"), (None, "31"), (3, "x")],
    )
    result_df = match_orders(spark, store, keys_df)
    assert sum(count_scanned_rows(result_df, ORDERS)) <= 4 * ROWS_PER_GROUP
    assert values(result_df) == values(orders.where("product_key = 3"))
    unmatched_keys_df = create_df(
        spark, "product_key long, region_key long", [(3, 40), (500, 31)]
    )
    assert (
        match_orders(spark, store, unmatched_keys_df).isEmpty()
        and match_orders(spark, store, unmatched_keys_df.limit(0)).isEmpty()
    )


def test_large_key_table_scans_only_matching_month_partitions(
    spark, orders, store, as_on_a_cluster
):
    keys_df = orders.where("order_date_key = 202401 AND channel_key = 10").select(
        "order_id"
    )
    result_df = match_orders(spark, store, keys_df).select("order_id")
    assert (
        keys_df.count() > order_lookup.MAX_LISTED_VALUES
        and sum(count_scanned_rows(result_df, ORDERS)) <= ROWS / 2
    )
    assert values(result_df) == values(keys_df)


def test_refunds_are_deduplicated_and_joined_to_every_order_line(
    spark, make_star, tmp_path
):
    store_orders(
        spark,
        make_star(
            fact_sales_order=[
                make_order("A"),
                make_order("A", None),
                make_order("B"),
                make_order("C"),
            ]
        ),
        tmp_path,
    )
    payments = [
        *[(1, "A", "2024-02-01", -30)] * 2,
        (2, "A", None, -5),
        (3, "A", "2024-03-01", 900),
    ]
    payments += [
        (4, "b", "2024-02-01", -1),
        (5, None, "2024-02-01", -1),
        (6, "C", "2024-02-01", None),
    ]
    result_df = refunded_orders(spark, make_star(customer_payments=payments), tmp_path)
    refunds_df = result_df.selectExpr(
        "order_id", "refund_count", "refunded_amount", "string(last_refund_date)"
    )
    assert values(refunds_df) == [("A", 2, 35, "2024-02-01")] * 2


def test_warehouse_filter_by_order_id_or_sku_skips_most_rows(
    spark, make_star, orders, tmp_path
):
    warehouse_load(
        spark, make_star().replace(fact_sales_order=orders), tmp_path, ROWS_PER_GROUP
    )
    star = Star(spark, tmp_path)
    selection = Selection({"sku": "H1"})
    by_id_df = star[ORDERS].where(col("order_id") == orders.first().order_id)
    by_sku_df = selection.rows(star, ORDERS, among=selection.narrowed(star, ORDERS))
    assert all(
        sum(count_scanned_rows(df, ORDERS)) <= 5 * ROWS_PER_GROUP
        for df in (by_id_df, by_sku_df)
    )
    assert (by_id_df.count(), by_sku_df.count()) == (1, 3)


def test_lookup_matches_exact_values_and_rerun_overwrites_store(
    spark, make_star, tmp_path
):
    assert fast_order_lookup(
        spark, make_star(fact_sales_order=[make_order("OLD", net_sales=None)]), tmp_path
    ).isEmpty()
    rows = [
        *[make_order("A")] * 2,
        make_order("A", None, product_key=None),
        make_order("a", 209901),
        make_order("A ", region_key=-7),
    ]
    result_df = fast_order_lookup(spark, make_star(fact_sales_order=rows), tmp_path)
    assert dict(values(result_df.groupBy("lookup_column").count())) == dict(
        zip(LOOKUP_COLUMNS, [3, 3, 4, 5, 4])
    )
    for column, value in [
        ("order_id", "OLD"),
        ("product_key", None),
        ("order_date_key", None),
        ("region_key", "x"),
    ]:
        assert find_orders(spark, tmp_path, column, value).isEmpty()

    cli_args = [
        "--store",
        str(tmp_path),
        "--column",
        "region_key",
        "--value",
        "-7",
        "--save",
        f"{tmp_path}/found",
    ]
    assert cli.main(["find_orders", *cli_args]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/found"), "order_id") == ["A "]
    with pytest.raises(ValueError, match="net_sales"):
        find_orders(spark, tmp_path, "net_sales", 1)


def test_lookup_is_correct_after_interrupted_rerun(
    spark, make_star, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        find_orders(spark, tmp_path, "order_id", "MOVED")
    store_orders(
        spark, make_star(fact_sales_order=[make_order("MOVED", 202401)]), tmp_path
    )
    original_store_clustered = order_lookup.store_clustered

    def store_then_interrupt(*args):
        original_store_clustered(*args)
        raise InterruptedError

    monkeypatch.setattr(order_lookup, "store_clustered", store_then_interrupt)
    with pytest.raises(InterruptedError):
        store_orders(
            spark, make_star(fact_sales_order=[make_order("MOVED", 202402)]), tmp_path
        )
    assert values(find_orders(spark, tmp_path, "order_id", "MOVED"), ORDERS.month) == [
        202402
    ]
