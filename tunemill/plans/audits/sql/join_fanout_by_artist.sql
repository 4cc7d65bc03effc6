WITH nominations AS ${keyed_awards}, records AS ${keyed_artists}, counts AS (
    SELECT artists AS artist_key, count(*) AS track_count,
           (SELECT count(*) FROM nominations WHERE artist = artists) AS by_artist,
           (SELECT count(*) FROM nominations WHERE nominee = artists) AS by_nominee,
           (SELECT count(*) FROM records WHERE name = artists) AS record_count
    FROM ${keyed_tracks}
    GROUP BY artists
)
SELECT *, track_count * greatest(1, by_artist) * greatest(1, by_nominee) * greatest(1, record_count)
              AS output_rows
FROM counts
