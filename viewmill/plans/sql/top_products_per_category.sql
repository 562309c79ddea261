SELECT category, row_number() OVER (
           PARTITION BY category ORDER BY count(DISTINCT user_id) DESC, count(*) DESC, product_id
       )::INT AS place,
       product_id, count(DISTINCT user_id) AS user_count, count(*) AS event_count
FROM bronze_views
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY category, product_id
QUALIFY place <= 10
