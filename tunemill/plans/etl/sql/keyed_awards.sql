-- The cleaned awards with their two join keys stripped.
SELECT * REPLACE (regexp_replace(artist, ${padding}, '', 'g') AS artist,
                  regexp_replace(nominee, ${padding}, '', 'g') AS nominee)
FROM ${clean_awards}
