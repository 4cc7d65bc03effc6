WITH tracks AS ${delivered_tracks}, artist_extracts AS ${crawled_artists}
SELECT * FROM ${published_tracks}
