WITH views AS (
    SELECT * FROM bronze_views
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), favourites AS (
    SELECT user_id, category AS top_category, count(*) AS top_views
    FROM views
    WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
)
SELECT user_id, count(*) AS event_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT (event_time AT TIME ZONE 'UTC')::DATE) AS active_days,
       min(event_time) AS first_view, max(event_time) AS last_view,
       top_category, top_views / count(*) AS top_share
FROM views LEFT JOIN favourites USING (user_id)
GROUP BY user_id, top_category, top_views
