WITH listed AS (
    SELECT DISTINCT * FROM product_snapshots
),
extracts AS (
    SELECT snapshot_no, lead(snapshot_no) OVER (ORDER BY snapshot_no) AS next_no
    FROM (SELECT DISTINCT snapshot_no FROM listed)
),
earlier AS (
    SELECT product_id, next_no AS snapshot_no, name, price, category
    FROM listed JOIN extracts USING (snapshot_no)
    WHERE next_no IS NOT NULL
),
compared AS (
    SELECT
        snapshot_no,
        product_id,
        CASE WHEN o.product_id IS NULL THEN 'insert' WHEN n.product_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        if(n.product_id IS NULL, o.name, n.name) AS name,
        if(n.product_id IS NULL, o.price, n.price) AS price,
        if(n.product_id IS NULL, o.category, n.category) AS category,
        list_filter(
            [
                if(o.category IS DISTINCT FROM n.category, 'category', NULL),
                if(o.name IS DISTINCT FROM n.name, 'name', NULL),
                if(o.price IS DISTINCT FROM n.price, 'price', NULL)
            ],
            lambda changed: changed IS NOT NULL AND o.product_id = n.product_id
        ) AS changed_columns
    FROM earlier AS o FULL JOIN listed AS n USING (product_id, snapshot_no)
)
SELECT * FROM compared WHERE change_type <> 'update' OR len(changed_columns) > 0
