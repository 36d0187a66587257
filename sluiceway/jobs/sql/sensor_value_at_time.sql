WITH @settled_readings,
probes AS (
    SELECT tag_webid, TIMESTAMPTZ '2025-03-30 00:00:00+00' + to_hours(8 * unnest(range(7))) AS query_time
    FROM (SELECT DISTINCT tag_webid FROM settled)
)
SELECT
    p.tag_webid,
    query_time,
    coalesce(v0 + (v1 - v0) * ((epoch_us(query_time) - t0) / (t1 - t0)), v0) AS linear_value,
    v0 AS step_value
FROM probes AS p ASOF LEFT JOIN segments AS s ON p.tag_webid = s.tag_webid AND epoch_us(query_time) >= t0
