WITH stored_ends AS (
    SELECT topic, kafka_partition, max(kafka_offset) AS stored_offset FROM bronze_views GROUP BY ALL
), compared AS (
    SELECT *, stored_offset IS NULL OR kafka_offset > stored_offset AS pending
    FROM view_messages FULL JOIN stored_ends USING (topic, kafka_partition)
)
SELECT topic, kafka_partition, stored_offset, max(kafka_offset) AS log_offset,
       count(*) FILTER (pending) AS pending_messages,
       coalesce(sum(octet_length(kafka_value)) FILTER (pending), 0)::BIGINT AS pending_bytes,
       min(kafka_timestamp) FILTER (pending) AS oldest_pending
FROM compared
GROUP BY ALL
