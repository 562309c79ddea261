SELECT kafka_partition, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM bronze_views
GROUP BY kafka_partition
ORDER BY kafka_partition
