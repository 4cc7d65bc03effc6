WITH cells AS (SELECT series, value, 30 AS bins FROM ${measure_cells})
SELECT series AS column_name, * EXCLUDE (series) FROM ${binned_cells}
