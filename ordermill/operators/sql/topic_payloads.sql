payloads AS (
    SELECT * REPLACE (make_timestamp(epoch_us(record_time)) AS record_time), try(decode(record_value)) AS body
    FROM order_topic
)
