WITH @sessionized_hits
SELECT hit_id, property_id, user_id, session_no, hit_no, session_start, landing_page,
    if(is_new, 'new', 'returning') AS visitor_type
FROM sessionized
