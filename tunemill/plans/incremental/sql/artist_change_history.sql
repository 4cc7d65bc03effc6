WITH replies AS (
    SELECT asked_for AS artist_id, fetched_at, lookup_id,
           CASE WHEN COLUMNS(['name', 'type', 'country', 'end_date']) NOT IN ${markers}
                THEN COLUMNS(['name', 'type', 'country', 'end_date']) END
    FROM ${flat_lookups}
), changes AS (
    SELECT *, [name, type, country, end_date] IS DISTINCT FROM lag([name, type, country, end_date])
                  OVER (PARTITION BY artist_id ORDER BY fetched_at, lookup_id) AS changed
    FROM replies
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY artist_id ORDER BY fetched_at, lookup_id))::INT
                  AS version_no
    FROM changes
)
SELECT artist_id, version_no, name, type, country, end_date, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY artist_id ORDER BY version_no) AS valid_to,
       count(*) AS reply_count
FROM numbered
GROUP BY artist_id, version_no, name, type, country, end_date
