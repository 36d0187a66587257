SELECT DISTINCT product_id, name, price, category
FROM product_snapshots
WHERE snapshot_no = (SELECT max(snapshot_no) FROM product_snapshots)
