WITH @settled_readings,
at_end AS (
    SELECT * FROM settled QUALIFY ts = max(ts) OVER (PARTITION BY tag_webid)
),
at_noon AS (
    SELECT * FROM settled
    WHERE ts <= TIMESTAMPTZ '2025-03-30 12:00:00+00'
    QUALIFY ts = max(ts) OVER (PARTITION BY tag_webid)
)
SELECT
    tag_webid,
    c.ts AS current_ts,
    c.value AS current_value,
    c.good AS current_good,
    e.ts AS end_ts,
    e.value AS end_value,
    e.good AS end_good,
    e.units
FROM at_end AS e LEFT JOIN at_noon AS c USING (tag_webid)
