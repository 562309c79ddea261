WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT ['day_category', 'day', 'category', 'all'][grouping(view_date, category) + 1] AS grain,
       view_date, category, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT product_id) AS product_count
FROM (SELECT *, utc::DATE AS view_date FROM views)
GROUP BY CUBE (view_date, category)
HAVING count(*) > 0
