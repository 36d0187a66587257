WITH @settled_readings,
placed AS (
    SELECT *, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2025-03-30 00:00:00+00')) // 576000000 AS interval_no
    FROM points
    WHERE ts >= TIMESTAMPTZ '2025-03-30 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-01 00:00:00+00'
)
SELECT
    tag_webid,
    ts,
    interval_no,
    value,
    row_number() OVER (PARTITION BY tag_webid, interval_no ORDER BY ts) = 1 AS is_first,
    row_number() OVER (PARTITION BY tag_webid, interval_no ORDER BY ts DESC) = 1 AS is_last,
    row_number() OVER (PARTITION BY tag_webid, interval_no ORDER BY value, ts) = 1 AS is_min,
    row_number() OVER (PARTITION BY tag_webid, interval_no ORDER BY value DESC, ts) = 1 AS is_max
FROM placed
QUALIFY is_first OR is_last OR is_min OR is_max
