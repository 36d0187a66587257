WITH @sessionized_hits
SELECT property_id, report_date, event_name, count(*) AS event_count, count(DISTINCT user_id) AS active_users
FROM hits
GROUP BY ALL
