SELECT column_name, row_count, null_count,
       column_name NOT IN ('country', 'type') AND 100 * null_count >= 85 * row_count
           AND row_count > 0 AS pruned
FROM (
    SELECT count(*) AS row_count, count(*) - count(COLUMNS([
        'year', 'title', 'category', 'nominee_nominee', 'artist', 'artist_id', 'sort_name', 'type',
        'country', 'begin_area', 'begin_date', 'end_date', 'genres', 'tags', 'release_groups',
        'timestamp']))
    FROM ${joined_tracks}
) UNPIVOT (null_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
