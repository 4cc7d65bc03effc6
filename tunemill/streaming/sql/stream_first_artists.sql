SELECT artist_id, lookup_id, fetched_at,
       CASE WHEN COLUMNS(['name', 'type', 'country']) NOT IN ${markers}
            THEN lower(COLUMNS(['name', 'type', 'country'])) END,
       count(*) OVER (PARTITION BY artist_id) AS reply_count
FROM ${flat_lookups}
WHERE artist_id NOT IN ${markers} AND name NOT IN ${markers}
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at, lookup_id) = 1
