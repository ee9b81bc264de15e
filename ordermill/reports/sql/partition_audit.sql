-- uses: log_events
SELECT partition_id, count(*) AS records, count(*) / sum(count(*)) OVER () AS share,
    min(record_offset) AS min_offset, max(record_offset) AS max_offset,
    count(DISTINCT record_offset) AS distinct_offsets,
    max_offset - min_offset + 1 - distinct_offsets AS unseen_offsets
FROM log_events
WHERE kind = 'sent'
GROUP BY partition_id
