WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), batched AS (
    SELECT utc, date_trunc('minute', utc) AS minute,
           time_bucket(INTERVAL 10 SECOND, kafka_timestamp AT TIME ZONE 'UTC') AS batch
    FROM views
), judged AS (
    SELECT minute, max(utc) OVER (
               ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
           ) AS horizon
    FROM batched
)
SELECT delay_seconds, count(minute) AS lost_count, count(DISTINCT minute) AS affected_minutes,
       count(minute) / (SELECT nullif(count(*), 0) FROM views) AS lost_share
FROM (SELECT unnest([0, 60, 300, 1800, 3600, 21600, 86400]) AS delay_seconds)
LEFT JOIN judged ON epoch_us(horizon) - epoch_us(minute) >= (60 + delay_seconds::BIGINT) * 1000000
GROUP BY delay_seconds
