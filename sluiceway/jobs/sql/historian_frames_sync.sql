WITH @newest_frames
SELECT frame_webid, name, template_name, start_time, end_time, primary_webid
FROM frames
WHERE start_time <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    AND (end_time IS NULL OR end_time >= TIMESTAMPTZ '2025-03-02 00:00:00+00')
