WITH @order_versions,
midnights AS (
    SELECT TIMESTAMPTZ '2025-03-02 00:00:00+00' + to_hours(24 * n) AS as_of FROM range(31) AS days(n)
)
SELECT as_of, status, count(*) AS order_count, sum(amount) FILTER (isfinite(amount)) AS total_amount
FROM midnights JOIN versions ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
GROUP BY ALL
