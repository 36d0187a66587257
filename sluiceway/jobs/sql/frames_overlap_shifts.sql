WITH @newest_frames,
shifts AS (
    SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_hours(8 * n) AS shift_start, shift_start + to_hours(8) AS shift_end
    FROM range(93) AS numbers(n)
)
SELECT
    frame_webid,
    shift_start,
    template_name,
    (epoch_us(least(coalesce(end_time, shift_end), shift_end)) - epoch_us(greatest(start_time, shift_start))) / 1e6
        AS overlap_seconds
FROM frames JOIN shifts ON start_time <= shift_end AND (end_time IS NULL OR end_time >= shift_start)
WHERE end_time IS NULL OR end_time >= start_time
