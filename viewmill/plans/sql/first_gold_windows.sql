WITH gold AS (
    SELECT table_name, time_window.start_time AS window_start,
           time_window.end_time AS window_end, category, event_count
    FROM (SELECT 'events_per_minute' AS table_name, * FROM gold_minute_counts
          UNION ALL BY NAME
          SELECT 'category_metrics' AS table_name, * FROM gold_category_counts)
)
SELECT table_name, row_number() OVER (
           PARTITION BY table_name
           ORDER BY window_start NULLS FIRST, window_end NULLS FIRST, category NULLS FIRST,
                    event_count
       )::INT AS place,
       window_start, window_end, category, event_count
FROM gold
QUALIFY place <= 100
