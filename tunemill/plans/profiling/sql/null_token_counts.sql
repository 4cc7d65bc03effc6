SELECT table_name, column_name, raw_text AS marker, count(*) AS n
FROM ${source_cells}
WHERE data_type = 'string' AND raw_text IN ${markers}
GROUP BY ALL
