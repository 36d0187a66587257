settled AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY tag_webid, ts ORDER BY ingested_at DESC) = 1
),
points AS (
    SELECT tag_webid, ts, value FROM settled WHERE good AND isfinite(value)
),
segments AS (
    SELECT tag_webid, epoch_us(ts) AS t0, value AS v0, lead(epoch_us(ts)) OVER w AS t1, lead(value) OVER w AS v1
    FROM points
    WINDOW w AS (PARTITION BY tag_webid ORDER BY ts)
)
