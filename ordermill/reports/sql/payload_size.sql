-- uses: topic_payloads
SELECT partition_id, record_offset, octet_length(record_value) AS size_bytes,
    length(regexp_replace(body, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS logged_size
FROM payloads
