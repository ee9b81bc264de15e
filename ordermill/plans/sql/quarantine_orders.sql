-- uses: topic_payloads, json_events
SELECT partition_id, record_offset,
    if(len(codes) = 0, 'valid', 'rejected') AS destination,
    if(len(codes) = 0, NULL, array_to_string(codes, ',')) AS reasons,
    if(len(codes) = 0, NULL, octet_length(record_value)) AS raw_bytes
FROM json_events
