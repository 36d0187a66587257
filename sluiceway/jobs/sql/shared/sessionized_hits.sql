hits AS (
    SELECT DISTINCT *, CAST(make_timestamp(epoch_us(ts)) AS date) AS report_date FROM web_hits
),
marked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000, true) AS opens
    FROM hits
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY property_id, user_id ORDER BY ts, hit_id)
),
numbered AS (
    SELECT *, CAST(sum(opens::int) OVER w AS bigint) AS session_no, report_date = min(report_date) OVER w AS is_new
    FROM marked
    WINDOW w AS (PARTITION BY property_id, user_id ORDER BY ts, hit_id)
),
sessionized AS (
    SELECT
        *,
        (user_id, session_no) AS session_id,
        row_number() OVER s AS hit_no,
        min(ts) OVER s AS session_start,
        (epoch_us(max(ts) OVER s) - epoch_us(min(ts) OVER s)) / 1e6 AS session_seconds,
        first_value(page_path) OVER s AS landing_page,
        first_value(traffic_source) OVER s AS session_source,
        first_value(medium) OVER s AS session_medium,
        session_seconds >= 10 OR count_if(event_name = 'page_view') OVER s >= 2 OR bool_or(is_key_event) OVER s AS engaged
    FROM numbered
    WINDOW s AS (
        PARTITION BY property_id, user_id, session_no ORDER BY ts, hit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
items AS (
    SELECT property_id, report_date, event_name, item.item_id, item.item_name, item.promotion_name,
        coalesce(item.quantity, 1) AS quantity, coalesce(item.price, 0) AS price
    FROM (SELECT *, unnest(item_list) AS item FROM hits)
    WHERE item IS NOT NULL
)
