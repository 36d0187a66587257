WITH @settled_readings,
clipped AS (
    SELECT
        tag_webid,
        epoch_us(TIMESTAMPTZ '2025-03-30 06:00:00+00') AS day_start,
        epoch_us(TIMESTAMPTZ '2025-03-31 06:00:00+00') AS day_end,
        greatest(t0, day_start) AS a,
        least(coalesce(t1, t0), day_end) AS b,
        if(a < b, (b - a) / 1e6, NULL) AS seconds,
        v0 + (v1 - v0) * ((a - t0) + (b - t0)) / 2 / (t1 - t0) AS middle,
        if(t0 >= day_start AND t0 < day_end, v0, NULL) AS own
    FROM segments
),
figures AS (
    SELECT
        tag_webid,
        sum(middle * seconds) AS area,
        [area, area / sum(seconds), sum(own), avg(own), min(own), max(own), count(own)] AS results
    FROM (SELECT DISTINCT tag_webid FROM settled) LEFT JOIN clipped USING (tag_webid)
    GROUP BY tag_webid
)
SELECT
    tag_webid,
    unnest(repeat(['TimeWeighted'], 2) || repeat(['EventWeighted'], 5)) AS basis,
    unnest(['Total', 'Average', 'Total', 'Average', 'Minimum', 'Maximum', 'Count']) AS summary_type,
    unnest(results) AS value
FROM figures
