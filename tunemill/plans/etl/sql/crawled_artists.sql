-- The extracted artists in the shape of the artist extracts.
SELECT row_number() OVER (ORDER BY page_id, entry_no) AS row_no, * EXCLUDE (page_id, entry_no)
FROM ${extract_artists}
