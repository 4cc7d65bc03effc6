WITH credits AS (
    SELECT track_id,
           nullif(regexp_replace(unnest(string_split(artists, ';')), ${padding}, '', 'g'), '')
               AS name
    FROM ${clean_tracks}
), roles AS (
    SELECT award_no, winner, unnest([artist, nominee]) AS name
    FROM (SELECT row_number() OVER () AS award_no, * FROM ${keyed_awards})
)
SELECT track_id, count(DISTINCT name)::INT AS credited_count,
       count(DISTINCT award_no) AS nominations, count(DISTINCT award_no) FILTER (winner) AS wins
FROM credits LEFT JOIN roles USING (name)
GROUP BY track_id
