WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), cohorted AS (
    SELECT user_id, utc::DATE AS view_date, min(utc) OVER (PARTITION BY user_id)::DATE AS cohort_date
    FROM views
), sizes AS (
    SELECT cohort_date, count(DISTINCT user_id) AS cohort_size FROM cohorted GROUP BY ALL
)
SELECT cohort_date, (view_date - cohort_date)::INT AS day_offset,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM cohorted JOIN sizes USING (cohort_date)
GROUP BY cohort_date, view_date, cohort_size
