SELECT table_name, column_name, sum(uses)::BIGINT AS n, count(filled_text) AS distinct_count,
       first(filled_text ORDER BY uses DESC, filled_text) AS top_value,
       nullif(max(uses), 0) AS top_count
FROM (
    SELECT table_name, column_name, filled_text, count(filled_text) AS uses
    FROM ${source_cells}
    WHERE data_type = 'string'
    GROUP BY ALL
)
GROUP BY ALL
