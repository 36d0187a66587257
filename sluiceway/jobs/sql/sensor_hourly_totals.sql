WITH @settled_readings,
buckets AS (
    SELECT *, unnest(range(t0 // 3600000000, t1 // 3600000000 + 1)) * 3600000000 AS t FROM segments
),
pieces AS (
    SELECT *, greatest(t0, t) AS a, least(t1, t + 3600000000) AS b FROM buckets
)
SELECT
    tag_webid,
    make_timestamptz(t) AS bucket_start,
    sum(b - a) / 1e6 AS covered_seconds,
    sum((v0 + (v1 - v0) * ((a - t0) + (b - t0)) / 2 / (t1 - t0)) * (b - a) / 1e6) AS total
FROM pieces
WHERE a < b
GROUP BY ALL
