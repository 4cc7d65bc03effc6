WITH cells AS ${measure_cells}
SELECT series AS column_name, count(value) AS n, lower_fence, upper_fence,
       count(*) FILTER (side = 'low') AS low_count, count(*) FILTER (side = 'high') AS high_count
FROM ${fenced_cells}
GROUP BY ALL
