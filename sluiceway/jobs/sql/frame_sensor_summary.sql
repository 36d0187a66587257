WITH @newest_frames,
@settled_readings
SELECT
    frame_webid,
    f.tag_webid,
    count(value) AS reading_count,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS avg_value
FROM frame_tags AS f
LEFT JOIN points AS p ON f.tag_webid = p.tag_webid AND ts >= start_time AND ts <= coalesce(end_time, 'infinity')
GROUP BY ALL
