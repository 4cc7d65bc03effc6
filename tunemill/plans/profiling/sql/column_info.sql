SELECT table_name, column_name, data_type, count(filled_text) AS filled_count,
       count(*) - count(filled_text) AS missing_count,
       (count(*) OVER (PARTITION BY table_name, data_type))::INT AS columns_of_type
FROM ${source_cells}
GROUP BY table_name, column_name, data_type
