WITH framed AS (
    SELECT date_trunc('hour', kafka_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           coalesce(octet_length(kafka_value), 0) AS bytes,
           CASE WHEN bytes >= 5 AND starts_with(hex(kafka_value), '00')
                THEN ('0x' || hex(kafka_value)[3:10])::BIGINT END AS schema_id
    FROM view_messages
)
SELECT hour_start, schema_id, schema_version, count(*) AS message_count,
       sum(bytes)::BIGINT AS value_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM framed LEFT JOIN schema_versions USING (schema_id)
GROUP BY hour_start, schema_id, schema_version
