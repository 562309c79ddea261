SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY max(event_time) DESC, product_id)::INT
           AS place,
       product_id, max(event_time) AS last_view
FROM bronze_views
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id, product_id
QUALIFY place <= 5
