-- The awards with markers as null and their two times as UTC instants.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(published_at, ${instant_notation}) AND published_at >= '0001'
         THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS published_at,
    CASE WHEN regexp_full_match(updated_at, ${instant_notation}) AND updated_at >= '0001'
         THEN try_cast(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS updated_at)
FROM ${extract_awards}
