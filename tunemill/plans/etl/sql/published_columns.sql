-- The size of each column that survives pruning.
SELECT column_name, count(*) AS row_count, count(nullif(cell.text, '')) AS filled_count,
       if(bool_and(cell.is_text), coalesce(sum(length(cell.text)), 0), NULL)::BIGINT AS char_count
FROM (
    UNPIVOT (
        SELECT {'text': COLUMNS(*)::VARCHAR, 'is_text': typeof(COLUMNS(*)) = 'VARCHAR'}
        FROM ${published_tracks}
    ) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
GROUP BY column_name
HAVING count(cell.text) > 0 OR column_name IN ('country', 'type')
