WITH @settled_readings,
minutes AS (
    SELECT *, unnest(range(t0 // 60000000, coalesce(t1, t0) // 60000000 + 1)) * 60000000 AS t FROM segments
)
SELECT tag_webid, make_timestamptz(t) AS ts, if(t = t0, v0, v0 + (v1 - v0) * ((t - t0) / (t1 - t0))) AS value
FROM minutes
WHERE t = t0 OR (t > t0 AND t < t1)
