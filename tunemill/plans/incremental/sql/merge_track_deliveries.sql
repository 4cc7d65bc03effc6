WITH in_order AS (
    SELECT 0 AS part, * FROM tracks UNION ALL SELECT 1, * FROM ${delivered_tracks}
)
SELECT * FROM (
    WITH tracks AS (
        SELECT row_number() OVER (ORDER BY part, row_no) AS row_no, * EXCLUDE (part, row_no)
        FROM in_order
    )
    SELECT * FROM ${clean_tracks}
)
