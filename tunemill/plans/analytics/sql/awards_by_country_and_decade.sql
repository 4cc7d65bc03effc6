SELECT coalesce(country, 'N/A') AS country, (floor(year / 10) * 10)::BIGINT AS decade,
       count(*) AS nominations, count(*) FILTER (winner) AS wins,
       count(DISTINCT artist) AS artist_count
FROM ${keyed_awards}
LEFT JOIN (SELECT DISTINCT name, country FROM ${keyed_artists} WHERE country IS NOT NULL)
       ON name = artist
GROUP BY ALL
