SELECT CASE WHEN 100 * count(COLUMNS(*)) OVER () > 15 * count(*) OVER () THEN COLUMNS(*) END
FROM (
    SELECT * REPLACE (coalesce(type, 'N/A') AS type, coalesce(country, 'N/A') AS country)
    FROM ${joined_tracks}
)
