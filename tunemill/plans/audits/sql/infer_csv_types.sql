WITH cells AS (
    SELECT table_name, unnest(names) AS column_name,
           nullif(unnest(if(verdict IN ('good', 'bad_type'), kinds, [])), 'none') AS kind
    FROM ${judged_records}
)
SELECT table_name, column_name,
       CASE WHEN count(kind) = 0 THEN 'double' WHEN bool_and(kind = 'integer') THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
            WHEN bool_and(kind = 'boolean') THEN 'boolean' ELSE 'string' END AS inferred_type,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'boolean') AS boolean_count,
       count(*) FILTER (kind = 'text') AS text_count
FROM cells
WHERE column_name != ''
GROUP BY table_name, column_name
