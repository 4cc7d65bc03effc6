-- The three joins, before any column is pruned or filled.
SELECT t.*, coalesce(a.year, n.year) AS year, coalesce(a.title, n.title) AS title,
       coalesce(a.category, n.category) AS category, coalesce(a.winner, n.winner, false) AS winner,
       n.nominee AS nominee_nominee, n.artist, r.* EXCLUDE (name)
FROM ${keyed_tracks} AS t
LEFT JOIN ${keyed_awards} AS a ON a.artist = t.artists
LEFT JOIN ${keyed_awards} AS n ON n.nominee = t.artists
LEFT JOIN ${keyed_artists} AS r ON r.name = t.artists
