WITH links AS (
    SELECT DISTINCT lower(id) AS member,
           CASE WHEN name NOT IN ${markers}
                THEN nullif(regexp_replace(lower(name), ${padding}, '', 'g'), '') END AS link
    FROM (
        SELECT body ->> 'id' AS id,
               unnest(list_append(body ->> '$.aliases[*].name', body ->> 'name')) AS name
        FROM ${good_lookups}
    )
    WHERE id NOT IN ${markers}
)
SELECT member AS artist_id, label AS group_id, group_size FROM ${linked_groups}
