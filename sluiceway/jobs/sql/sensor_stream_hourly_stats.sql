WITH @settled_readings
SELECT
    tag_webid,
    make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS bucket_start,
    count(*) AS reading_count,
    sum(value) AS total,
    avg(value) AS average,
    min(value) AS min_value,
    max(value) AS max_value
FROM points
GROUP BY ALL
