WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, product_id) AS seat
    FROM (SELECT DISTINCT user_id, product_id, event_time FROM bronze_views)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.user_id) AS user_count
    FROM (SELECT *, seat + unnest([-3, -2, -1, 1, 2, 3]) AS other_seat FROM entries) a
    JOIN entries b ON b.user_id = a.user_id AND b.seat = a.other_seat
    WHERE a.product_id <> b.product_id
      AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 1800000000
    GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY user_count DESC, other_product_id)::INT
           AS place,
       other_product_id, user_count
FROM pairs
WHERE user_count >= 2
QUALIFY place <= 5
