SELECT DISTINCT hit_id, property_id, user_id, ts, event_name, page_path, revenue FROM web_hits
