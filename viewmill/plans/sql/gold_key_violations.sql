WITH gold AS (
    SELECT table_name, time_window.start_time AS window_start,
           time_window.end_time AS window_end, category, event_count
    FROM (SELECT 'events_per_minute' AS table_name, * FROM gold_minute_counts
          UNION ALL BY NAME
          SELECT 'category_metrics' AS table_name, * FROM gold_category_counts)
)
SELECT table_name, window_start, window_end, category,
       CASE WHEN window_start IS NULL OR window_end IS NULL
                 OR (category IS NULL AND table_name = 'category_metrics') THEN 'null_key'
            WHEN count(DISTINCT event_count) > 1 THEN 'conflict'
            WHEN count(*) > 1 THEN 'repeat' END AS problem,
       count(*) AS row_count, min(event_count) AS min_count, max(event_count) AS max_count
FROM gold
GROUP BY table_name, window_start, window_end, category
HAVING problem IS NOT NULL
