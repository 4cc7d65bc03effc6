-- The popularity of each complete listing, by whether its track is listed again.
SELECT if(count(*) OVER (PARTITION BY track_id) > 1, 'repeated', 'unique') AS series,
       popularity::DOUBLE AS value
FROM ${complete_tracks}
