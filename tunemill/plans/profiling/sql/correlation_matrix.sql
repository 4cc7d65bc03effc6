WITH cells AS ${measure_cells}
SELECT a.series AS column_a, b.series AS column_b, count(a.value + b.value) AS n,
       CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
             AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM cells AS a JOIN cells AS b USING (row_no)
GROUP BY a.series, b.series
