WITH claims AS (
    SELECT product_id, category, count(*) AS views
    FROM bronze_views
    WHERE product_id IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, sum(views)::BIGINT AS event_count, count(*) AS category_count,
       first(category ORDER BY views DESC, category) AS main_category,
       max(views) / sum(views) AS main_share
FROM claims
GROUP BY ALL
HAVING count(*) > 1
