-- The cleaned artists with their join key stripped.
SELECT * REPLACE (regexp_replace(name, ${padding}, '', 'g') AS name) FROM ${clean_artists}
