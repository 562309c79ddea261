WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), minutes AS (
    SELECT date_trunc('minute', utc) AS minute, count(*) AS event_count FROM views GROUP BY ALL
)
SELECT grain, date_trunc(grain, minute) AT TIME ZONE 'UTC' AS period_start,
       sum(event_count)::BIGINT AS event_count, count(*) AS active_minutes,
       max(event_count) AS peak_minute_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM minutes)
GROUP BY ALL
