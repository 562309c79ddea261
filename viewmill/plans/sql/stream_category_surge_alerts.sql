WITH views AS (
    SELECT *, event_time AT TIME ZONE 'UTC' AS utc
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), cells AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, utc) AS opening, category, count(*) AS event_count
    FROM views
    GROUP BY ALL
), history AS (
    SELECT category, sum(event_count) AS usual, sum(sum(event_count)) OVER () AS usual_total
    FROM served_category_counts
    WHERE event_count > 0
    GROUP BY category
)
SELECT opening AT TIME ZONE 'UTC' AS window_start,
       (opening + INTERVAL 10 MINUTE) AT TIME ZONE 'UTC' AS window_end,
       category, event_count, event_count / total AS share, usual / usual_total AS baseline_share
FROM (SELECT *, sum(event_count) OVER (PARTITION BY opening) AS total FROM cells)
JOIN history USING (category)
WHERE event_count >= 10 AND event_count * usual_total >= 3 * usual * total
  AND window_end <= (SELECT max(event_time) FROM views) - INTERVAL 1 MINUTE
