WITH gold AS (
    SELECT table_name, time_window.start_time AT TIME ZONE 'UTC' AS window_start,
           time_window.end_time AT TIME ZONE 'UTC' AS window_end, category, event_count
    FROM (SELECT 'events_per_minute' AS table_name, * FROM gold_minute_counts
          UNION ALL BY NAME
          SELECT 'category_metrics' AS table_name, * FROM gold_category_counts)
), keyed AS (
    SELECT table_name, window_start, window_end, category, max(event_count) AS event_count
    FROM gold
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL
      AND (category IS NOT NULL OR table_name = 'events_per_minute')
    GROUP BY ALL
    HAVING count(DISTINCT gold.event_count) = 1
)
SELECT * FROM keyed
