WITH RECURSIVE @asset_paths,
@settled_readings,
members AS (
    SELECT unnest(ids) AS top, tag_webids FROM paths JOIN asset_elements USING (element_webid)
),
sizes AS (
    SELECT top, count(*) AS element_count FROM members GROUP BY top
),
tags AS (
    SELECT DISTINCT top, unnest(tag_webids) AS tag_webid FROM members
)
SELECT
    top AS element_webid,
    element_count,
    count(DISTINCT tags.tag_webid) AS tag_count,
    count(ts) AS reading_count,
    count(ts) FILTER (good AND isfinite(value)) AS usable_count,
    max(ts) FILTER (good AND isfinite(value)) AS last_ts
FROM sizes LEFT JOIN tags USING (top) LEFT JOIN settled USING (tag_webid)
GROUP BY ALL
