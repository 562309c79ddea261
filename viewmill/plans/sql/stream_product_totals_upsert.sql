SELECT product_id, count(*) AS event_count, min(event_time) AS first_view,
       max(event_time) AS last_view
FROM bronze_views
WHERE product_id IS NOT NULL
GROUP BY ALL
