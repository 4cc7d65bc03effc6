-- Every data cell of the three sources as text, with its column's type.
WITH cells AS (
    SELECT 'tracks' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM tracks) ON COLUMNS(*))
    UNION ALL SELECT 'awards', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM awards) ON COLUMNS(*))
    UNION ALL SELECT 'artist_extracts', * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM artist_extracts)
        ON COLUMNS(*))
)
SELECT table_name, name AS column_name, replace(lower(value[1]), 'varchar', 'string') AS data_type,
       value[2] AS raw_text, CASE WHEN raw_text NOT IN ${markers} THEN raw_text END AS filled_text
FROM cells
WHERE name != 'row_no'
