payloads AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(received_at)) AS received_at, request_body AS body
    FROM order_requests
)
