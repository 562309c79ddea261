WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), marked AS (
    SELECT *, coalesce(epoch_us(utc) - max(epoch_us(utc)) OVER earlier > 1800000000, true) AS opens
    FROM views
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY epoch_us(utc)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), assigned AS (
    SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY user_id ORDER BY utc)
                  AS session_start
    FROM marked
)
SELECT user_id, session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS event_count
FROM assigned
GROUP BY ALL
HAVING max(utc) + INTERVAL 31 MINUTE <= (SELECT date_trunc('millisecond', max(utc)) FROM views)
