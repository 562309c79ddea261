WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), batched AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, kafka_timestamp AT TIME ZONE 'UTC') AS batch FROM views
), horizons AS (
    SELECT batch, max(max(event_time)) OVER (
               ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) AS horizon
    FROM batched
    GROUP BY batch
)
SELECT date_trunc('minute', utc) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('minute', utc) + INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS event_count
FROM batched JOIN horizons USING (batch)
WHERE (horizon IS NULL OR window_end > horizon - INTERVAL 1 MINUTE)
  AND window_end <= (SELECT max(event_time) FROM views) - INTERVAL 1 MINUTE
GROUP BY ALL
