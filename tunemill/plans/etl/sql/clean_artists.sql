WITH lowered AS (
    SELECT nullif(lower(COLUMNS(* EXCLUDE (row_no))), 'n/a')
    FROM (
        SELECT * FROM ${nulled_artists}
        WHERE artist_id IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY row_no) = 1
    )
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(begin_date, '\d{4}(-\d\d){0,2}') AND begin_date >= '0001'
         THEN try_cast((begin_date || '-01-01')[:10] AS DATE) END AS begin_date,
    CASE WHEN regexp_full_match(end_date, '\d{4}(-\d\d){0,2}') AND end_date >= '0001'
         THEN try_cast((end_date || '-01-01')[:10] AS DATE) END AS end_date,
    CASE WHEN timestamp >= '0001' AND regexp_full_match(
                  timestamp, '\d{4}-\d\d-\d\d[t ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
         THEN try_cast(upper(timestamp) AS TIMESTAMP) END AS timestamp)
FROM lowered
