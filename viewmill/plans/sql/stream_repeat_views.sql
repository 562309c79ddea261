SELECT DISTINCT user_id, product_id, event_time
FROM bronze_views v
WHERE EXISTS (
    SELECT 1 FROM bronze_views earlier
    WHERE earlier.user_id = v.user_id AND earlier.product_id = v.product_id
      AND earlier.event_time < v.event_time
      AND earlier.event_time >= v.event_time - INTERVAL 10 MINUTE
)
