SELECT year, category, nominee, artist,
       first(winner ORDER BY updated_at DESC NULLS LAST, winner DESC NULLS LAST) AS winner,
       max(updated_at) AS last_updated, count(*) AS row_count,
       count(DISTINCT winner) = 2 AS disputed
FROM ${timed_awards}
GROUP BY year, category, nominee, artist
