WITH extracts AS (
    SELECT snapshot_no, row_number() OVER (ORDER BY snapshot_no) AS place
    FROM (SELECT DISTINCT snapshot_no FROM product_snapshots)
),
listed AS (
    SELECT *, place - row_number() OVER (PARTITION BY product_id, name, price, category ORDER BY place) AS run
    FROM (SELECT DISTINCT * FROM product_snapshots) JOIN extracts USING (snapshot_no)
),
runs AS (
    SELECT product_id, name, price, category, run, min(snapshot_no) AS valid_from, max(place) AS last_place
    FROM listed
    GROUP BY ALL
)
SELECT product_id, valid_from, snapshot_no AS valid_to, name, price, category
FROM runs LEFT JOIN extracts ON place = last_place + 1
