WITH portions AS (
    SELECT trigger_seconds, topic, kafka_partition,
           time_bucket(to_seconds(trigger_seconds), kafka_timestamp AT TIME ZONE 'UTC') AS batch,
           count(*) AS messages, sum(coalesce(octet_length(kafka_value), 0)) AS bytes
    FROM (SELECT *, unnest([10, 30]) AS trigger_seconds FROM view_messages)
    GROUP BY ALL
), batches AS (
    SELECT trigger_seconds, batch, sum(messages) AS total, sum(bytes) AS total_bytes,
           max(messages) AS largest_portion
    FROM portions
    GROUP BY ALL
)
SELECT trigger_seconds, date_trunc('hour', batch) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS batch_count, sum(total)::BIGINT AS message_count,
       max(total)::BIGINT AS peak_messages, max(total_bytes)::BIGINT AS peak_bytes,
       max(largest_portion) AS peak_partition_messages
FROM batches
GROUP BY ALL
