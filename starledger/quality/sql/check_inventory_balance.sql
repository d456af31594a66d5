WITH snapshots AS (SELECT DISTINCT * FROM fact_inventory)
SELECT s.month_key, s.product_key,
       s.beginning_inventory_qty + s.production_receipts_qty - s.shipped_qty - s.ending_inventory_qty AS balance_diff,
       s.beginning_inventory_qty - earlier.ending_inventory_qty AS carry_diff
FROM snapshots s
LEFT JOIN snapshots earlier
       ON earlier.product_key = s.product_key AND earlier.month_key = s.month_key - if(s.month_key % 100 = 1, 89, 1)
WHERE balance_diff IS DISTINCT FROM 0 OR carry_diff <> 0
