SELECT *
FROM (SELECT DISTINCT * FROM bronze_views WHERE product_id IS NOT NULL)
QUALIFY coalesce(event_id, '') = '' OR row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp, topic, kafka_partition, kafka_offset
) = 1
