WITH @settled_readings
SELECT
    tag_webid,
    ts,
    value,
    good,
    row_number() OVER (PARTITION BY tag_webid ORDER BY ts) AS reading_no,
    (reading_no + 999) // 1000 AS page_no
FROM settled
WHERE ts BETWEEN TIMESTAMPTZ '2025-03-30 06:00:00+00' AND TIMESTAMPTZ '2025-03-31 18:00:00+00'
