-- uses: topic_payloads, json_events
SELECT partition_id, record_offset, len(codes) = 0 OR codes = ['out_of_range'] AS conforms,
    if(conforms, '', array_to_string(codes, ',')) AS violations
FROM json_events
