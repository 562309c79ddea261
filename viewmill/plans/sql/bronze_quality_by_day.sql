WITH checked AS (
    SELECT *, epoch_us(kafka_timestamp) - epoch_us(event_time) AS delay,
           (event_id IS NULL)::INT + (user_id IS NULL)::INT + (product_id IS NULL)::INT
               + (category IS NULL)::INT + (event_timestamp IS NULL)::INT AS null_fields
    FROM bronze_views
)
SELECT topic, (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS row_count,
       count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS repeated_rows,
       count(*) FILTER (null_fields = 5) AS empty_rows,
       count(*) FILTER (null_fields BETWEEN 1 AND 4) AS incomplete_rows,
       count(event_timestamp) FILTER (event_time IS NULL) AS bad_time_rows,
       count(*) FILTER (delay > 60000000) AS late_rows,
       count(*) FILTER (delay < -60000000) AS future_rows
FROM checked
GROUP BY ALL
