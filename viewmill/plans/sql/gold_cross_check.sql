WITH gold AS (
    SELECT table_name, time_window.start_time AS window_start,
           time_window.end_time AS window_end, category, event_count
    FROM (SELECT 'events_per_minute' AS table_name, * FROM gold_minute_counts
          UNION ALL BY NAME
          SELECT 'category_metrics' AS table_name, * FROM gold_category_counts)
)
SELECT window_start, window_end,
       (sum(event_count) FILTER (table_name = 'events_per_minute'))::BIGINT AS minute_total,
       (sum(event_count) FILTER (table_name = 'category_metrics'))::BIGINT AS category_total,
       coalesce(minute_total, 0) - coalesce(category_total, 0) AS difference
FROM gold
GROUP BY window_start, window_end
HAVING minute_total IS DISTINCT FROM category_total
