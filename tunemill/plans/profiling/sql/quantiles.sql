SELECT series AS column_name, unnest(range(101))::INT AS pct,
       unnest(quantile_cont(value, [pct / 100 FOR pct IN range(101)])) AS value
FROM ${measure_cells}
WHERE value IS NOT NULL
GROUP BY series
