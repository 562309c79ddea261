WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), steps AS (
    SELECT user_id, lag(category) OVER in_order AS from_category, category AS to_category
    FROM (SELECT DISTINCT user_id, product_id, category, utc FROM views WHERE category IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY utc, product_id, category)
    QUALIFY utc <= lag(utc) OVER in_order + INTERVAL 30 MINUTE
)
SELECT from_category, to_category, count(*) AS step_count, count(DISTINCT user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS probability
FROM steps
GROUP BY from_category, to_category
