WITH links AS (
    SELECT DISTINCT regexp_replace(lower(piece), ${padding}, '', 'g') AS member, artists AS link
    FROM (SELECT artists, unnest(string_split(artists, ';')) AS piece FROM ${nulled_tracks})
    WHERE member != ''
)
SELECT member AS artist_key, label AS group_key, group_size FROM ${linked_groups}
