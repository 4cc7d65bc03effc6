-- Each good lookup with its reply as a flat artist row.
SELECT lookup_id, run_id, artist_id AS asked_for, fetched_at,
       coalesce(body ->> 'id', '') AS artist_id,
       coalesce(body ->> 'name', '') AS name,
       coalesce(body ->> 'sort-name', '') AS sort_name,
       coalesce(body ->> 'type', '') AS type,
       coalesce(body ->> 'country', 'N/A') AS country,
       coalesce(body ->> '$."begin-area".name', 'N/A') AS begin_area,
       coalesce(body ->> '$."life-span".begin', 'N/A') AS begin_date,
       coalesce(body ->> '$."life-span".end', 'N/A') AS end_date,
       coalesce(array_to_string(body ->> '$.genres[*].name', ', '), '') AS genres,
       coalesce(array_to_string(body ->> '$.tags[*].name', ', '), '') AS tags,
       coalesce(array_to_string(body ->> '$."release-groups"[*].title', ', '), '')
           AS release_groups,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp
FROM ${good_lookups}
