SELECT artist_id, times_listed, first_listed_at, count(DISTINCT lookup_id) AS failed_lookups,
       max(fetched_at) AS last_tried_at
FROM (
    SELECT artist_id, count(*) AS times_listed, min(listed_at) AS first_listed_at
    FROM ${page_entries} ANTI JOIN ${good_lookups} USING (artist_id)
    GROUP BY artist_id
) LEFT JOIN artist_details USING (artist_id)
GROUP BY ALL
