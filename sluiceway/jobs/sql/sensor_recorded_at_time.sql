WITH @newest_frames,
@settled_readings
SELECT frame_webid, f.tag_webid, start_time AS query_time, ts, value, good
FROM frame_tags AS f ASOF LEFT JOIN settled AS s ON f.tag_webid = s.tag_webid AND start_time >= ts
