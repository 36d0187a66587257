frames AS (
    SELECT * FROM event_frames
    QUALIFY row_number() OVER (PARTITION BY frame_webid ORDER BY ingested_at DESC) = 1
),
frame_tags AS (
    SELECT DISTINCT * FROM (
        SELECT frame_webid, start_time, end_time, unnest(tag_webids) AS tag_webid
        FROM frames JOIN asset_elements ON primary_webid = element_webid
        WHERE start_time IS NOT NULL
    )
    WHERE tag_webid IS NOT NULL
)
