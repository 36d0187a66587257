WITH @settled_readings
SELECT tag_webid, make_timestamptz(t0) AS outage_start, make_timestamptz(t1) AS outage_end, (t1 - t0) / 1e6 AS outage_seconds
FROM segments
WHERE t1 - t0 > 1800000000
