WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), cells AS (
    SELECT date_trunc('minute', utc) AS minute, category, count(*) AS events FROM views GROUP BY ALL
), minutes AS (
    SELECT minute, sum(events)::BIGINT AS event_count,
           first(category ORDER BY events DESC, category) FILTER (category IS NOT NULL)
               AS top_category
    FROM cells
    GROUP BY ALL
), compared AS (
    SELECT *, sum(event_count) OVER (ORDER BY minute RANGE INTERVAL 60 MINUTE PRECEDING)
                  - event_count AS hour_before
    FROM minutes
)
SELECT minute AT TIME ZONE 'UTC' AS minute_start, event_count, hour_before / 60 AS baseline,
       top_category
FROM compared
WHERE event_count >= 10 AND event_count * 20 > hour_before
  AND minute >= (SELECT min(minute) FROM minutes) + INTERVAL 60 MINUTE
