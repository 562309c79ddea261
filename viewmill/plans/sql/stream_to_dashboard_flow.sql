WITH views AS (
    SELECT category, event_time AT TIME ZONE 'UTC' AS time, date_trunc('minute', time) AS minute
    FROM bronze_views
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
), served AS (
    SELECT * FROM views WHERE minute + INTERVAL 2 MINUTE <= (SELECT max(time) FROM views)
), labelled AS (
    SELECT 'hour' AS panel, date_trunc('hour', minute) AS period, NULL AS category, minute
    FROM served
    UNION ALL SELECT 'day', date_trunc('day', minute), NULL, minute FROM served
    UNION ALL SELECT 'total', NULL, NULL, minute FROM served
    UNION ALL SELECT 'category', NULL, category, minute FROM served WHERE category IS NOT NULL
    UNION ALL SELECT 'peak_minute', minute, NULL, minute FROM served WHERE minute = (
        SELECT minute FROM served GROUP BY minute ORDER BY count(*) DESC, minute LIMIT 1
    )
    UNION ALL SELECT 'top_category', NULL, category, minute FROM served WHERE category = (
        SELECT category FROM served WHERE category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
    )
)
SELECT panel, period AT TIME ZONE 'UTC' AS period_start, category, count(*) AS event_count,
       count(DISTINCT minute) AS active_minutes, event_count / active_minutes AS mean_per_minute,
       CASE WHEN category IS NOT NULL THEN count(*) / (SELECT count(category) FROM served) END
           AS share
FROM labelled
GROUP BY panel, period, category
