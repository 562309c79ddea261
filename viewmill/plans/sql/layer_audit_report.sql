SELECT 'bronze' AS layer, count(*) AS row_count, count(*) AS event_total,
       max(event_time) AS high_water_mark
FROM bronze_views
UNION ALL
SELECT 'silver', count(*), count(*), max(event_time) FROM bronze_views WHERE product_id IS NOT NULL
UNION ALL
SELECT 'gold_minute_counts', count(*), sum(event_count)::BIGINT,
       max(time_window.end_time)
FROM gold_minute_counts
UNION ALL
SELECT 'gold_category_counts', count(*), sum(event_count)::BIGINT,
       max(time_window.end_time)
FROM gold_category_counts
UNION ALL
SELECT 'served_minute_counts', count(*), sum(event_count)::BIGINT,
       max(window_end) AT TIME ZONE 'UTC'
FROM served_minute_counts
UNION ALL
SELECT 'served_category_counts', count(*), sum(event_count)::BIGINT,
       max(window_end) AT TIME ZONE 'UTC'
FROM served_category_counts
