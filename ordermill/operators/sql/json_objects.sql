-- DuckDB accepts NaN, Infinity and trailing commas, which strict JSON does not.
json_objects AS MATERIALIZED (
    SELECT *, CASE
        WHEN NOT json_valid(body) THEN NULL
        WHEN regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN NULL
        WHEN json_type(body) = 'OBJECT' THEN body::JSON
    END AS doc
    FROM payloads
)
