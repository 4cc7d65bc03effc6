WITH bearers AS (
    SELECT regexp_replace(lower(name), ${padding}, '', 'g') AS borne, lower(artist_id) AS id, row_no
    FROM ${nulled_artists}
    WHERE borne != '' AND artist_id IS NOT NULL
)
SELECT borne AS name_key, count(DISTINCT id) AS id_count, arg_min(id, row_no) AS first_id,
       (SELECT count(*) FROM ${name_keys} AS k WHERE source = 'track' AND k.name_key = borne)
           AS track_rows
FROM bearers
GROUP BY borne
HAVING id_count > 1
