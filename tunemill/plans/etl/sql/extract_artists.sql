SELECT page_id, entry_no, flat.* EXCLUDE (lookup_id, run_id, asked_for, fetched_at)
FROM ${page_entries} AS entry
JOIN ${flat_lookups} AS flat ON flat.run_id = entry.run_id AND flat.asked_for = entry.artist_id
QUALIFY row_number() OVER (PARTITION BY page_id, entry_no ORDER BY lookup_id) = 1
