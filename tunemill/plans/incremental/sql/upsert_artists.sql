WITH started AS (
    SELECT * EXCLUDE (row_no, timestamp) REPLACE (lower(artist_id) AS artist_id)
    FROM ${nulled_artists}
    WHERE artist_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(artist_id) ORDER BY row_no) = 1
), updates AS (
    SELECT * EXCLUDE (lookup_id, run_id, asked_for, fetched_at, timestamp)
             REPLACE (lower(artist_id) AS artist_id)
    FROM (
        SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ${markers} THEN COLUMNS(*) END
        FROM ${flat_lookups}
    )
    WHERE artist_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(artist_id) ORDER BY fetched_at DESC, lookup_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM started ANTI JOIN updates USING (artist_id)
UNION ALL SELECT *, 'updated' FROM updates SEMI JOIN started USING (artist_id)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN started USING (artist_id)
