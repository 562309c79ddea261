SELECT category, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS share
FROM bronze_views
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY category
