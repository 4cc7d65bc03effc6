SELECT column_name, value, n,
       (1000 * n // total + (2 * (1000 * n % total) >= total)::INT) / 10 AS percentage
FROM (
    SELECT column_name, filled_text AS value, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY column_name) AS total
    FROM ${source_cells}
    WHERE column_name IN ('explicit', 'time_signature', 'track_genre') AND filled_text IS NOT NULL
    GROUP BY column_name, filled_text
)
