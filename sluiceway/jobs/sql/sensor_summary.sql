WITH @settled_readings,
figures AS (
    SELECT
        tag_webid,
        sum((v0 + v1) / 2 * (t1 - t0) / 1e6) AS area,
        [area, area / (sum(t1 - t0) / 1e6), sum(v0), avg(v0), min(v0), max(v0), count(v0)] AS results
    FROM (SELECT DISTINCT tag_webid FROM settled) LEFT JOIN segments USING (tag_webid)
    GROUP BY tag_webid
)
SELECT
    tag_webid,
    unnest(repeat(['TimeWeighted'], 2) || repeat(['EventWeighted'], 5)) AS basis,
    unnest(['Total', 'Average', 'Total', 'Average', 'Minimum', 'Maximum', 'Count']) AS summary_type,
    unnest(results) AS value
FROM figures
