payloads AS (SELECT line_text AS body FROM order_files)
