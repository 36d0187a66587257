WITH @newest_frames,
referenced AS (
    SELECT *, unnest(referenced_webids) AS element_webid FROM frames
)
SELECT frame_webid, primary_webid AS element_webid, 'primary' AS relationship_type, start_time, end_time
FROM frames
WHERE primary_webid <> ''
UNION
SELECT frame_webid, element_webid, 'referenced', start_time, end_time
FROM referenced
WHERE element_webid <> '' AND element_webid IS DISTINCT FROM primary_webid
