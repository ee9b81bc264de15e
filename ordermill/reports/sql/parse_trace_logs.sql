-- uses: log_events
SELECT * EXCLUDE (line_text) FROM log_events
