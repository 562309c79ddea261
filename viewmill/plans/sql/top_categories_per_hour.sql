WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), cells AS (
    SELECT date_trunc('hour', utc) AT TIME ZONE 'UTC' AS hour_start, category,
           count(*) AS event_count
    FROM views
    GROUP BY ALL
)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY event_count DESC, category)::INT AS place,
       category, event_count, event_count / total AS share
FROM (SELECT *, sum(event_count) OVER (PARTITION BY hour_start) AS total FROM cells)
WHERE category IS NOT NULL
QUALIFY place <= 3
