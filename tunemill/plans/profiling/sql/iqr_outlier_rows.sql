WITH cells AS ${measure_cells}
SELECT row_no, series AS column_name, track_id, value, side
FROM ${fenced_cells}
WHERE side IS NOT NULL
