SELECT event_id, user_id, product_id, category, event_time
FROM bronze_views
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND category IS NOT NULL AND event_timestamp IS NOT NULL AND event_time IS NOT NULL
