-- The distinct lookups that were answered with a JSON object.
SELECT DISTINCT * REPLACE (try_cast(body AS JSON) AS body)
FROM artist_details
WHERE status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
