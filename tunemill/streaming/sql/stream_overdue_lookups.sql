SELECT * FROM ${page_entries} AS entry
WHERE NOT EXISTS (
    SELECT 1 FROM ${good_lookups} AS reply
    WHERE reply.run_id = entry.run_id AND reply.artist_id = entry.artist_id
      AND reply.fetched_at BETWEEN entry.listed_at AND entry.listed_at + INTERVAL 1 HOUR)
