SELECT artist_key, track_count, popular_tracks, count(year) AS nominations,
       count(*) FILTER (winner) AS wins, min(year) AS first_year, max(year) AS last_year
FROM (
    SELECT artists AS artist_key, count(*) AS track_count,
           count(*) FILTER (popularity_category IN ('high', 'very high')) AS popular_tracks
    FROM ${keyed_tracks}
    GROUP BY artists
) LEFT JOIN ${keyed_awards} ON artist_key IN (artist, nominee)
GROUP BY ALL
