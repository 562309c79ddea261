WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), days AS (
    SELECT utc::DATE AS day, category, count(*) AS events FROM views GROUP BY ALL
)
SELECT coalesce(today.day, earlier.day + 1) AS view_date,
       coalesce(today.category, earlier.category) AS category,
       coalesce(today.events, 0) AS event_count, coalesce(earlier.events, 0) AS previous_count,
       (event_count - previous_count) / earlier.events AS growth
FROM days today
FULL JOIN days earlier
  ON earlier.day + 1 = today.day AND earlier.category IS NOT DISTINCT FROM today.category
WHERE view_date IN (SELECT day FROM days)
