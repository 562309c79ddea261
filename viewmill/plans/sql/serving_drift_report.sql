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
), served AS (
    SELECT 'events_per_minute' AS table_name, * FROM served_minute_counts
    UNION ALL BY NAME
    SELECT 'category_metrics' AS table_name, * FROM served_category_counts
), marks AS (
    SELECT table_name, max(window_end) AS mark FROM served GROUP BY ALL
)
SELECT coalesce(g.table_name, s.table_name) AS table_name,
       coalesce(g.window_start, s.window_start) AS window_start,
       coalesce(g.window_end, s.window_end) AS window_end,
       coalesce(g.category, s.category) AS category,
       CASE WHEN g.table_name IS NULL THEN 'extra'
            WHEN s.table_name IS NOT NULL THEN 'stale'
            WHEN g.window_end <= mark THEN 'missing'
            ELSE 'pending' END AS status,
       g.event_count AS gold_count, s.event_count AS served_count
FROM keyed g
FULL JOIN served s
  ON g.table_name = s.table_name AND g.window_start = s.window_start
 AND g.window_end = s.window_end AND g.category IS NOT DISTINCT FROM s.category
LEFT JOIN marks ON marks.table_name = g.table_name
WHERE (g.event_count = s.event_count) IS NOT TRUE
