SELECT * FROM bronze_views WHERE product_id IS NOT NULL
