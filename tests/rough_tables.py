"""Generate a dirty copy of the sample tables for tests, with extra nulls, duplicate rows and one hot product key."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-nullable columns by table. Tables not listed here are copied unchanged.
NON_NULLABLE_COLUMNS = {
    "dim_product": {
        "product_key",
        "sku",
        "product_name",
        "product_family",
        "launch_month_key",
    },
    "control_totals": {
        "control_id",
        "book_id",
        "quarter_seq",
        "control_kind",
        "amount",
    },
    "orders": {"o_orderkey"},
    "fact_sales_order": {"order_id"},
    "fact_production": {"month_key", "product_key"},
    "fact_inventory": {"month_key", "product_key"},
    "fact_cashflow": {"cashflow_id"},
    "order_intake": {"order_id", "revision", "received_at", "order_date"},
    "supply_plan": {"month_key", "product_key", "plant_key"},
    "customer_payments": {"payment_id"},
}
TABLES_WITHOUT_DUPLICATES = {"dim_product", "control_totals", "orders"}


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for file in sorted(Path(source_dir).glob("*.parquet")):
        table = pq.read_table(file)
        if file.stem in NON_NULLABLE_COLUMNS:
            rows = table.to_pylist()
            hot_product_key = rows[0].get("product_key")
            for row in rows:
                # Seed from the row's content so that duplicates stay identical, as the data model requires.
                row_rng = random.Random(repr(row))
                if "order_id" in row and row_rng.random() < 0.3:
                    row["product_key"] = hot_product_key
                row.update(
                    {
                        name: None
                        for name in row
                        if name not in NON_NULLABLE_COLUMNS[file.stem]
                        and row_rng.random() < 0.04
                    }
                )
            if file.stem not in TABLES_WITHOUT_DUPLICATES:
                rows += rng.choices(rows, k=len(rows) // 20) + [
                    rows[len(rows) // 2]
                ] * (len(rows) // 3)
            rng.shuffle(rows)
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, target_dir / file.name)
    return str(target_dir)
