WITH old_table AS ${enrich_tracks},
listings AS (SELECT 0 AS part, * FROM tracks UNION ALL SELECT 1, * FROM ${delivered_tracks}),
nominations AS (SELECT * FROM awards UNION ALL SELECT * FROM ${seed_awards_table}),
new_table AS (
    WITH tracks AS (
        SELECT row_number() OVER (ORDER BY part, row_no) AS row_no, * EXCLUDE (part, row_no)
        FROM listings
    ), awards AS (SELECT * FROM nominations)
    SELECT * FROM ${enrich_tracks}
), counted AS (
    SELECT track_id,
           count(*) FILTER (kind = 'old') AS old_rows, count(*) FILTER (kind = 'new') AS new_rows,
           count(*) FILTER (kind = 'added') AS added_rows,
           count(*) FILTER (kind = 'removed') AS removed_rows
    FROM (
        SELECT 'old' AS kind, track_id FROM old_table
        UNION ALL SELECT 'new', track_id FROM new_table
        UNION ALL SELECT 'added', track_id FROM (FROM new_table EXCEPT ALL FROM old_table)
        UNION ALL SELECT 'removed', track_id FROM (FROM old_table EXCEPT ALL FROM new_table)
    )
    GROUP BY track_id
)
SELECT track_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
       * EXCLUDE (track_id)
FROM counted
WHERE added_rows + removed_rows > 0
