-- The artists with an id on each good search page.
SELECT page_id, entry_no, run_id, entry ->> 'id' AS artist_id, fetched_at AS listed_at
FROM (
    SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS entry_no
    FROM (SELECT *, json_extract(body, '$.artists[*]') AS entries FROM ${good_pages})
)
WHERE artist_id IS NOT NULL
