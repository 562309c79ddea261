WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), late AS (
    SELECT date_trunc('minute', utc) AS window_start,
           date_trunc('minute', utc) + INTERVAL 1 MINUTE AS window_end,
           category, count(*) AS added
    FROM views
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, window_end, category,
       coalesce(event_count + added, event_count, added) AS event_count,
       CASE WHEN added IS NULL THEN 'unchanged' WHEN was_served THEN 'updated' ELSE 'inserted' END
           AS outcome
FROM (SELECT *, true AS was_served FROM served_category_counts)
FULL JOIN late USING (window_start, window_end, category)
