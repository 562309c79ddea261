WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), paced AS (
    SELECT user_id,
           count(*) OVER (
               PARTITION BY user_id ORDER BY epoch_us(utc)
               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS burst,
           count(DISTINCT hour(utc)) OVER (PARTITION BY user_id, utc::DATE) AS active_hours
    FROM (SELECT DISTINCT user_id, product_id, utc FROM views)
)
SELECT user_id, count(*) AS event_count, max(burst) AS peak_burst,
       max(active_hours)::INT AS peak_active_hours,
       CASE WHEN peak_burst < 20 THEN 'all_day' WHEN peak_active_hours < 20 THEN 'burst'
            ELSE 'both' END AS reason
FROM paced
GROUP BY user_id
HAVING peak_burst >= 20 OR peak_active_hours >= 20
