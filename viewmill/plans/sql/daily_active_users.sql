WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), cohorted AS (
    SELECT user_id, utc::DATE AS view_date, min(utc) OVER (PARTITION BY user_id)::DATE AS cohort_date
    FROM views
)
SELECT view_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (view_date = cohort_date) AS new_users,
       active_users - new_users AS returning_users, count(*) / active_users AS views_per_user
FROM cohorted
GROUP BY view_date
