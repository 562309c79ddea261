WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), minutes AS (
    SELECT date_trunc('minute', utc) AS minute, count(*) AS event_count FROM views GROUP BY ALL
), grid AS (
    SELECT day, unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT DISTINCT utc::DATE::TIMESTAMP AS day FROM views)
), filled AS (
    SELECT day, minute, coalesce(event_count, 0) AS event_count
    FROM grid LEFT JOIN minutes USING (minute)
)
SELECT minute AT TIME ZONE 'UTC' AS minute_start, event_count,
       sum(event_count) OVER (ORDER BY minute RANGE INTERVAL 14 MINUTE PRECEDING) / 15
           AS moving_mean,
       sum(event_count) OVER (PARTITION BY day ORDER BY minute)::BIGINT AS day_running_total
FROM filled
